"""Compare the bit- and row-level quote state scans with a sequential pass over the segments."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lit

from aeromart.operators.bitmaps import key_word_index
from aeromart.sources import quote_scan

KEEPS = (False, True)
FLIPS = (True, False)
CLOSES = (False, False)
OPENS = (True, True)


@pytest.mark.parametrize("at_first", [False, True])
def test_scan_computes_start_and_end_state_of_each_segment(spark, at_first):
    rng, segments, expected = random.Random(3), [], {}
    for run in range(40):
        weights = [rng.choice([1, 200]), 1, *[rng.choice([0, 1])] * 2]
        start, is_open = rng.randrange(130), at_first
        for position in range(start, start + rng.randrange(1, 300)):
            (transition,) = rng.choices([KEEPS, FLIPS, CLOSES, OPENS], weights)
            segments.append((run, position, *transition))
            expected[run, position] = (is_open, is_open := transition[is_open])

    ddl = "run int, place bigint, open_if_outside boolean, open_if_inside boolean"
    by_word = spark.createDataFrame(segments, ddl).groupBy(
        "run", key_word_index("place")
    )
    words_df = quote_scan.scan_bits(
        by_word.agg(*quote_scan.quote_state_aggregates("place"))
    )
    begins_open = quote_scan.begins_open(lit(at_first))
    scanned_df = quote_scan.scan_rows(
        words_df, Window.partitionBy("run").orderBy("word")
    ).select(
        "run",
        "word",
        quote_scan.bits_beginning_open(begins_open),
        quote_scan.bits_ending_open(begins_open),
    )
    actual = {
        (run, 64 * word + bit): (start_bits >> bit & 1, end_bits >> bit & 1)
        for run, word, start_bits, end_bits in scanned_df.collect()
        for bit in range(64)
    }
    assert expected.items() <= actual.items()
