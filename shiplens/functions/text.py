"""Word tokenization for free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, regexp_extract_all

from shiplens.functions import ColumnOrName

# Matches a sequence of letters, combining marks and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++|\p{So}"


def words(text: ColumnOrName) -> Column:
    """Tokenize text into words, ignoring differences in case, spacing and Unicode composition."""

    # Spark has no built-in Unicode normalisation. This UDF is nested so that it is pickled by value
    # and executors don't need the package installed.
    @pandas_udf("string")
    def normalize_text(texts: pd.Series) -> pd.Series:
        return (
            texts.str.normalize("NFD").str.upper().str.casefold().str.normalize("NFC")
        )

    return regexp_extract_all(normalize_text(text), lit(_WORD_PATTERN), 0)
