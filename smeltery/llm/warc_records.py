"""Serialise and parse WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import string
import uuid
from dataclasses import dataclass
from urllib.parse import quote

_PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class PageMetadata:
    """The page id and URL that, together with the payload, identify a capture."""

    page_id: int | None
    url: str | None

    def record_id(self, digest: str, date: str) -> str:
        name = repr((self.page_id, self.url, digest, date))
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


@dataclass(frozen=True)
class Record:
    fields: dict[str, str]
    block: bytes

    @classmethod
    def of(
        cls,
        page: PageMetadata,
        payload: bytes,
        date: str,
        original: PageMetadata | None = None,
    ) -> "Record":
        """Build a response record or, given an ``original``, a revisit that omits the payload."""
        digest = payload_digest(payload)
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": page.record_id(digest, date),
            "WARC-Date": date,
            "WARC-Target-URI": encode_target_uri(page.url),
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if page.page_id is not None:
            fields[_PAGE_ID_FIELD] = str(page.page_id)
        if original:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original.record_id(digest, date),
                "WARC-Refers-To-Target-URI": encode_target_uri(original.url),
                "WARC-Refers-To-Date": date,
            }
        http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        return cls(
            fields,
            http_header % len(payload) + _BLANK_LINE + (b"" if original else payload),
        )

    @classmethod
    def parse(cls, content: bytes) -> "Record":
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.pop("Content-Length", -1))
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError("not a whole WARC record")
        return cls(fields, body[:length])

    def __bytes__(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])

    @property
    def page_id(self) -> int | None:
        return (
            int(self.fields[_PAGE_ID_FIELD]) if _PAGE_ID_FIELD in self.fields else None
        )

    @property
    def payload(self) -> bytes:
        return self.block.partition(_BLANK_LINE)[2]


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII without spaces to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
