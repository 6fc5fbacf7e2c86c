"""Jobs that process the CDC log directly: decoding, audits and history."""
