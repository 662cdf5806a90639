import pytest
import tiktoken

from skyledger.llm.vocabulary import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks()


@pytest.fixture(scope="session")
def tokenizer(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
