"""Where the test tables are: the folder named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
