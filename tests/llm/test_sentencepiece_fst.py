import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from ratepress.llm import sentencepiece_fst as fst


def unigram_model(fallback):
    """A small unigram model put together by hand."""
    proto = sentencepiece_model_pb2.ModelProto()
    kinds = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    if fallback:
        kinds += [(f"<0x{b:02X}>", 0, 6) for b in range(256)]
    pieces = "▁ a b c d ab abc bcd ▁a ▁ab cd dd é".split()
    kinds += [(p, -1.37 * (i % 5) - 2.11 / (i + 1), 1) for i, p in enumerate(pieces)]
    for piece, score, kind in kinds:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, fallback
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


def check(model, texts, ties=False):
    """Ids must be the library's; with `ties`, pieces that cost the same may come in another order."""
    mine, theirs = fst.Transducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts:
        ids = np.frombuffer(mine.encode(text), "<i4").tolist()
        want = theirs.encode(text)
        assert (sorted(ids) == sorted(want)) if ties else (ids == want), text
        assert mine.decode(ids) == theirs.decode(ids)


def test_bpe_paths_equal_the_library():
    model, rng = fst.load_model(), random.Random(7)
    pieces = [p.replace("▁", " ") for p in fst.Transducer(model).score]
    texts = ["", " ", "\n", "word", "a" * 5000, " " * 300, "foo_bar.baz² ²x"]
    texts += ["".join(rng.choice(pieces) if rng.random() < 0.8 else rng.choice("ab \n\t①😀_.́") for _ in range(8))
              for _ in range(5000)]
    check(model, texts)


@pytest.mark.parametrize("fallback", [True, False])
def test_unigram_paths_equal_the_library(fallback):
    rng = random.Random(8)
    check(unigram_model(fallback), ["".join(rng.choice("aabbccdd é  xy😀") for _ in range(rng.randint(0, 20)))
                                    for _ in range(3000)], ties=True)


def test_documents_come_back(documents):
    model = fst.load_model()
    texts = [None, "", "  two  spaces ", "line\n\tnext", "naïve ①😀", "same", "same", "long text " * 20_000]
    coded = fst.encode_texts(documents(texts), model).cache()
    assert all(r["decodes"] and r["n_tokens"] == len(r["ids"]) for r in coded.collect())
    back = {r["doc_id"]: r["text"] for r in fst.decode_ids(coded, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert fst.encode_texts(documents([]), model).count() == 0


def test_other_models_are_refused():
    proto = sentencepiece_model_pb2.ModelProto.FromString(unigram_model(True))
    proto.normalizer_spec.precompiled_charsmap = b"x"
    with pytest.raises(ValueError):
        fst.Transducer(proto.SerializeToString())
    assert os.environ["TOKENIZER_DIR"]
