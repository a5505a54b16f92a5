"""Piece encoding with a model that has a compiled character map, against the library. All texts are made up for the test."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from starmart.llm.pieces import PieceEncoder


@pytest.fixture(scope="module")
def model():
    """The public model with the library's own normalisation rules put in."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as f:
        proto.ParseFromString(f.read())
    rules = sentencepiece_model_pb2.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    return proto.SerializeToString()


def test_ids_equal_the_library(model):
    pick = random.Random(8)
    parts = ["word", " ", "  ", "é", "é", "ﬁ", "Ⅷ", "ＡＢ", "　", "日本", "ｶﾞ", "🙂", "ñ", "½", "\t", "\n", "ß", "½ﬁ", "​", "한", "x"]
    encoder, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["éﬁ", "", *("".join(pick.choices(parts, k=pick.randrange(1, 12))) for _ in range(1000))]
    assert encoder.map.units
    assert encoder.encode(texts) == library.encode(texts)


def test_spans_cover_the_source(model):
    encoder = PieceEncoder(model)
    spans = encoder.spans("éﬁ ＡＢ")
    assert [i for i, _, _ in spans] == encoder.encode(["éﬁ ＡＢ"])[0]
    assert spans[-1][2] == len("éﬁ ＡＢ".encode()) and all(a <= b for _, a, b in spans)
