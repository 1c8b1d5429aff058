"""Piece models of other kinds than the default: character maps, unigram scores, no bytes."""

import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from voltlake.llm.pieces import CharacterMap, PieceTransducer, encode_pieces, read_model

# Made up for the test: full-width and joined letters, loose accents, controls, odd spaces.
TEXTS = ["", " ", "\x01", "ＡＢＣ　ﬁne", "éạ́ x", "à́̂b", "①②  ½", "line\nbreak\tend ", "　", "한국 한", "zq ab ▁ab  qz"]


def _random_texts(letters: str, count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(count)]


def _unigram(rule: str, squeeze: bool, with_bytes: bool) -> bytes:
    """A small model written by hand: pieces of a few letters with scores of their own."""
    rng = random.Random(3)
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = with_bytes
    model.normalizer_spec.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    pieces = [("<unk>", 0.0, kinds.UNKNOWN)]
    pieces += [(f"<0x{b:02X}>", 0.0, kinds.BYTE) for b in range(256) if with_bytes]
    names = sorted({"▁", "a", "b", "c", "xy"} | {rng.choice(["▁", ""]) + "".join(rng.choices("abcxyz", k=rng.randrange(2, 5))) for _ in range(60)})
    pieces += [(name, -rng.uniform(2, 12), kinds.NORMAL) for name in names]
    for name, score, kind in pieces:
        model.pieces.add(piece=name, score=score, type=kind)
    return model.SerializeToString()


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("with_bytes", [False, True])
def test_unigram_models_encode_as_the_library_does(rule, squeeze, with_bytes):
    model = _unigram(rule, squeeze, with_bytes)
    library, own = SentencePieceProcessor(model_proto=model), PieceTransducer(model)
    for text in TEXTS + _random_texts("abcxyz  ＡＢé́", 300):
        assert own.encode(text) == library.encode(text), repr(text)


def test_merging_model_with_a_character_map(spark):
    model = sentencepiece_model_pb2.ModelProto.FromString(read_model())
    rules = sentencepiece_model_pb2.NormalizerSpec.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    model = model.SerializeToString()
    texts = TEXTS + _random_texts("abcdehinorst  ＡＢé́\n", 100)
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    got = [r.token_ids for r in encode_pieces(docs, model).orderBy("doc_id").collect()]
    assert got == [*SentencePieceProcessor(model_proto=model).encode(texts), []]


def test_longest_rule_wins_and_nothing_else_changes():
    rules = CharacterMap([("a", "1"), ("ab", "2"), ("abc", "3"), ("c", ""), ("]", "[")])
    assert rules.apply("abcabxac]\nb") == "32x1[\nb"
    assert CharacterMap([]).apply("as it is") == "as it is"
