"""Tests that tasks receive texts in blocks of bounded size."""

from regionlens.llm.blocks import BATCH_BYTES, BLOCK_BYTES, map_blocks


def test_block_and_batch_sizes_are_bounded_for_large_partition(spark):
    def measure_blocks(blocks):
        for block in blocks:
            buffer_bytes = block.get_total_buffer_size()
            yield {"rows": [block.num_rows], "held": [buffer_bytes]}

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "binary(repeat('x', 100000))"
    )
    block_stats = map_blocks(texts_df, measure_blocks, "rows long, held long").collect()
    assert sum(block.rows for block in block_stats) == 300
    assert max(block.rows for block in block_stats) == BLOCK_BYTES // 100_000
    assert max(block.held for block in block_stats) < 1.1 * BATCH_BYTES
