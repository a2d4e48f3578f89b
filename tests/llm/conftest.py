import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from salesmart.llm.bpe import Vocabulary
from salesmart.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY


@pytest.fixture(scope="session")
def vocabularies():
    return {name: Vocabulary.load(name) for name in (BYTE_VOCABULARY, WORD_VOCABULARY)}


@pytest.fixture(scope="session")
def library_tokenizers(vocabularies):
    return {
        name: Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
        for name in vocabularies
    }


@pytest.fixture(scope="session")
def vocabulary(vocabularies):
    return vocabularies[BYTE_VOCABULARY]
