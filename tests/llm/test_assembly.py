"""Conversations, source mixes and the whole pipeline."""

import re

import pytest
from pyspark.sql import functions as F
from texts import SCHEMA, made_up, rows, words

from ratinglens.llm import conversations, mixing

# Made-up chat turns.
HELLO, REPLY, MORE = ("user", "hello"), ("assistant", "hi <|im_end|> <\\|x"), ("user", None)
CHATS = {1: [HELLO], 2: [HELLO, REPLY], 3: [HELLO, REPLY, MORE], 4: [HELLO, REPLY, MORE], 5: [REPLY], 6: [HELLO, (None, "hi")], 7: [("user", "hell")]}


def parsed(chat):
    turns = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", chat, re.S)
    return [(role, re.sub(r"<\\(\\*)\|", r"<\1|", text)) for role, text in turns]


def test_only_maximal_conversations_remain(spark):
    turns = [(conv, number, *turn) for conv, chat in CHATS.items() for number, turn in enumerate(chat)]
    table = spark.createDataFrame(turns + turns[:3] + [(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    found = {row.conv_id: parsed(row.chat) for row in conversations.render_conversations(table).collect()}
    assert found == {conv: [(role or "unknown", text or "") for role, text in CHATS[conv]] for conv in (3, 5, 6, 7)}
    assert conversations.render_conversations(table.limit(0)).count() == 0


def test_targets_reshare_what_is_above_a_limit():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 450) == [200, 250 / 3, 500 / 3]
    assert mixing.source_targets([10, 100, 0], [3, 1, 2], 165) == [20, 145, 0]
    assert mixing.source_targets([], [], 0) == []


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_block_order_is_a_permutation(size):
    import numpy as np

    assert sorted(mixing._permuted(np.arange(size), size, 1, 2)) == list(range(size))


def test_mix_meets_targets_and_repeats(spark, documents):
    mix = mixing.SourceMix(documents, (3, 1, 2), 1.5)
    taken = mix.taken().toPandas()
    assert len(taken) == documents.count() and (taken.taken <= 2 * taken["size"]).all()
    by_source = documents.select("doc_id", "source").toPandas().merge(taken, on="doc_id").groupby("source").agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (by_source["size"] == by_source.source_size).all()
    assert ((by_source.taken - by_source.target).abs() <= 2 * mixing.BLOCK_WORDS).all()
    again = mixing.SourceMix(documents.repartition(5), (3, 1, 2), 1.5).taken().toPandas()
    assert again.sort_values("doc_id").taken.tolist() == taken.sort_values("doc_id").taken.tolist()


def test_blocks_hold_the_words_of_their_documents(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    blocks = mixing.SourceMix(docs, share=2.0, shard_blocks=8).packed().collect()
    assert all(len(words(row.text)) == row.n_words <= mixing.BLOCK_WORDS for row in blocks)
    assert sorted(w for row in blocks for w in words(row.text)) == sorted(2 * [w for row in rows() for w in words(row[1])])
    assert len({(row.shard, row.slot) for row in blocks}) == len(blocks)


def test_mix_of_small_sources_repeated_and_null_ids(spark):
    """Rows are documents of their own, and a source of less than a block comes near its target."""
    table = [(1, made_up(1000, 1), "a"), (1, made_up(1000, 1), "a"), (None, made_up(700, 2), "a"), (None, None, "a"), (2, "", None)]
    found = mixing.SourceMix(spark.createDataFrame(table, "doc_id long, text string, source string")).taken().collect()
    assert sorted((row.doc_id or 0, row["size"], row.taken) for row in found) == [(0, 0, 0), (0, 700, 700), (1, 1000, 1000), (1, 1000, 1000), (2, 0, 0)]
    table = [(i, made_up(20, i), source) for i, source in enumerate("abc")]
    found = mixing.SourceMix(spark.createDataFrame(table, "doc_id long, text string, source string"), (3, 1, 2), 1.5).taken().collect()
    assert sorted(row.taken for row in found) == [20, 40, 40]


def test_shards_of_a_large_mix_add_up():
    """Groups of shards have proportional shares, and all slots are in one shard each."""
    import numpy as np

    slots = np.array([70_001, 5, 0, 129_999])
    quota = [mixing._shard_quota(slots, 1000, shard, 3) for shard in range(201)]
    assert [int(count.sum()) for _, count in quota] == [1000] * 200 + [5]
    assert (sum(count for _, count in quota) == slots).all()
    for (first, count), (following, _) in zip(quota, quota[1:]):
        assert (first + count == following).all()
    assert abs(quota[64][0][0] - 64 * 350) < 100 and np.std([count[0] for _, count in quota[:200]]) > 5


def test_mix_of_nothing(spark):
    mix = mixing.SourceMix(spark.createDataFrame([], SCHEMA))
    assert mix.taken().count() == mix.packed().count() == 0


def test_pipeline_stages(spark, odd_documents, odd_dir):
    import corpus_pipeline

    clashing = spark.createDataFrame([*rows(), (99, made_up(9), None, None, None, None)], SCHEMA).withColumn("_key", F.lit("mine")).withColumn("key", F.lit(7))
    for docs in (odd_documents, clashing):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, odd_dir).checkpoint()
            assert left.columns == columns and left.count() <= docs.count()
            docs = left
        if docs.columns == clashing.columns:
            assert {(row.n_words, row._key, row.key) for row in docs.filter("doc_id < 99").collect()} == {(-1, "mine", 7)}
        assert corpus_pipeline.training_mix(spark, docs, odd_dir).count() > 0
