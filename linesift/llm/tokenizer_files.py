"""Read tokenizer files on the driver. Their bytes are shipped to executors with the job."""

import os
from pathlib import Path

from linesift.errors import InvalidInputError, MissingInputError, SetupError

MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SetupError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def read_tokenizer_file(path: str | Path) -> bytes:
    """Read a tokenizer file, raising if it is missing or too large to ship to every executor."""
    path = Path(path)
    if not path.is_file():
        raise MissingInputError(f"tokenizer not found: {path}")
    if path.stat().st_size > MAX_FILE_BYTES:
        raise InvalidInputError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return path.read_bytes()
