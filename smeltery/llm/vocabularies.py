"""Locate and read tokenizer files. The files only need to exist on the driver."""

import os
import pathlib

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_FILE_BYTES = 2**26


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, raising ``ValueError`` if it is too large to broadcast."""
    file = pathlib.Path(path)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return file.read_bytes()
