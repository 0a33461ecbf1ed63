import itertools
import os

import pytest
from tokenizers import Tokenizer

from kerbside.llm.corpus import read_corpus
from kerbside.llm.vocabulary import DEFAULT_TOKENIZER
from tests.llm.corpus import write_corpus


@pytest.fixture
def make_corpus(tmp_path):
    """Return a factory that writes corpus tables to a new directory."""
    counter = itertools.count()
    return lambda **tables: write_corpus(tmp_path / f"corpus-{next(counter)}", **tables)


@pytest.fixture
def table(spark, make_corpus):
    """Return a factory for DataFrames with a corpus table's schema plus conflicting columns."""
    return lambda rows, name="documents": read_corpus(
        spark, make_corpus(**{name: rows}), name
    )


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
