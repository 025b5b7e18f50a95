"""Loading vocabulary files for public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``TOKENIZER_DIR`` if no path is given.

    The file is read on the driver and shipped with the tasks, so executors need no local copy.
    """
    if path is not None:
        return Path(path).read_bytes()
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name).read_bytes()
