"""Name normalisation for matching spelling variants."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalise_spelling(name: str) -> Column:
    """Lowercase a string column and strip accents, spaces and punctuation.

    Spark has no Unicode decomposition, so this uses a pandas UDF; apply it after aggregating. The
    helpers are nested so that they are pickled by value and executors need not import the package.
    """

    def normalise_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text).lower()
        return "".join(
            char for char in decomposed if char.isalpha() or "0" <= char <= "9"
        )

    @pandas_udf("string")
    def normalise_names(names: pd.Series) -> pd.Series:
        return names.map(normalise_text, na_action="ignore")

    return normalise_names(name)
