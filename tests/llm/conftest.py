import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows."""
    def build(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string" + extra)
    return build
