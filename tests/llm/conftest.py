"""Shared corpus fixtures for the LLM job tests."""

import pytest
from tokenizers import Tokenizer

from lotline.llm.corpus import BYTE_BPE, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (50, 1, 0),
            (50, 1, 0),
            (50, 0, 1),
            (11, None, None),
            (None, 1, 0),
            (23, 0, None),
        ],
        benchmark=[
            *[(9, generate_text(1, 30))] * 2,
            (10, generate_text(1, 12)),
            (11, "two, WORDS"),
            (12, None),
            (13, "?!"),
            (None, generate_text(3, 15)),
        ],
        pages=[
            (1, None, None),
            (2, "", ""),
            (3, "example.com/en/50", "plain text"),
            *[(4, "HTTP://WWW.Example.COM/en/50?x=/y#z", "<p>twice</p>")] * 2,
            (None, "ftp://user@example.net:21/es/99999999999999999999", "<"),
            (5, "http://example.com", "<nav>menu</nav>"),
            (6, "x://notexample.com/en/?a://b.net/fr/", "<p>a<p>b"),
            (7, "://ÉXAMPLE.net/fr/\n", "&"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
