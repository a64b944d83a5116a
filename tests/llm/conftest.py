import os

import pytest


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the folder of a sample dataset with 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the vocabulary files.")
    return os.environ["TOKENIZER_DIR"]
