"""Where the public tokenizer files are."""

from __future__ import annotations

import os


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: the folder in TOKENIZER_DIR).

    The file must exist at this path on every executor.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
