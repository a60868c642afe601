"""Shared tokenizer fixtures for the corpus tests."""

import pytest
import sentencepiece

from stillhere.llm.piece_model import PieceModel, tokenizer_path
from stillhere.llm.plans import TOKENIZER


@pytest.fixture(scope="session")
def model_path():
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def piece_model(model_path):
    return PieceModel(model_path)


@pytest.fixture(scope="session")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)
