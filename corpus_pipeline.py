"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of `documents`.
"""

from ratepress.llm import exact_dedup, mixing, near_dedup, sentencepiece_fst, weak_quality
from ratepress.llm.common import read_table, stage


def drop_poor_texts(spark, docs, data_dir):
    """Documents that the quality classifier, trained on them, keeps."""
    return weak_quality.keep_good(docs)


def drop_exact_copies(spark, docs, data_dir):
    """One document for each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark, docs, data_dir):
    """One document for each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark, docs, data_dir):
    """Documents as the mix of sources takes them; one taken twice is two rows."""
    return mixing.take_mix(docs)


def encode(spark, docs, data_dir):
    """Token ids of every document."""
    return sentencepiece_fst.encode_texts(docs, sentencepiece_fst.load_model())


STAGES = [
    ("quality", drop_poor_texts),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark, data_dir):
    """Apply all stages to the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
