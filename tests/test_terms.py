"""Test that code is tokenized with a single regex extraction."""

import re
from itertools import pairwise, product

from pyspark.sql import functions as F

from codeassay.functions.terms import normalize_code, terms
from tests.support import create_code_df, physical_plan, to_sorted_tuples


def test_tokenizes_all_short_strings_with_single_regex_extraction(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("aB1_", repeat=length)
    ]
    files_df = create_code_df(spark, texts).repartition(2)
    code_col = F.col("code")
    assert (
        physical_plan(files_df.select(terms(code_col).alias("terms"))).count(
            "regexp_extract_all"
        )
        == 1
    )
    result_df = files_df.select(
        "file_id",
        normalize_code(code_col).alias("text"),
        terms(code_col).alias("terms"),
    )
    for file_id, normalized_text, actual_terms in to_sorted_tuples(result_df):
        tokens = re.findall("[a-z0-9]+", texts[file_id].replace("aB", "a B").lower())
        unigrams = [token for token in tokens if len(token) > 1 and token[0].isalpha()]
        assert (normalized_text, actual_terms) == (
            " ".join(tokens),
            [*unigrams, *map(" ".join, pairwise(unigrams))],
        )
