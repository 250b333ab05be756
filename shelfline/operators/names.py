"""A similarity join of names that differ by case, spacing or one typing error.

A form is a name in lower case without white space.  A typing error inserts,
removes or replaces one letter or swaps two neighbours.  Cut into four pieces,
a form keeps at least two of them through any one error, so two such forms meet
on a pair of pieces; each pair holds about half of the name, so few others do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = 4
MIN_LENGTH = 8


def name_form(name: Column) -> Column:
    return F.translate(F.lower(name), " \t\n\r", "")


def _piece_keys(form: Column, length: Column, shifts: tuple[int, ...]) -> Column:
    """Keys of all pairs of pieces of a form, cut as one of ``length`` letters is.

    With shifts (0, 1) the form may hold one letter more than ``length``: pieces
    behind it stand one place later.
    """
    edge = lambda i: F.floor(length * i / PIECES).cast("int")
    piece = lambda i, shift: F.substring(form, edge(i) + 1 + shift, edge(i + 1) - edge(i))
    return F.array(*[F.xxhash64(length, F.lit(PIECES * i + j), piece(i, a), piece(j, b))
                     for i in range(PIECES) for j in range(i + 1, PIECES) for a in shifts for b in shifts if a <= b])


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one inserted, removed, replaced or swapped letter turns ``a`` into ``b``."""
    x, y = F.split(a, ""), F.split(b, "")
    differs = F.filter(F.transform(F.arrays_zip(x.alias("x"), y.alias("y")), lambda p, i: F.when(p["x"] != p["y"], i)), lambda i: i.isNotNull())
    swapped = F.transform(F.array(differs), lambda d: (F.size(d) == 2) & (F.get(d, F.lit(1)) == F.get(d, F.lit(0)) + 1)
                          & (F.get(x, F.get(d, F.lit(0))) == F.get(y, F.get(d, F.lit(1)))) & (F.get(x, F.get(d, F.lit(1))) == F.get(y, F.get(d, F.lit(0)))))
    return (F.levenshtein(a, b, 1) >= 0) | ((F.length(a) == F.length(b)) & F.get(swapped, F.lit(0)))


def similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of the distinct values of ``form`` that are one typing error apart.

    Both must have at least eight letters and the same digits in the same
    order: names often differ only in a size or a number.
    """
    long = (forms.select("form").distinct().where(F.length("form") >= MIN_LENGTH)
                 .select("form", F.regexp_replace("form", "[^0-9]", "").alias("digits"), F.length("form").alias("n")))
    own = long.select(F.col("form").alias("a"), F.col("digits").alias("da"), F.explode(_piece_keys(F.col("form"), F.col("n"), (0,))).alias("key"))
    # A form meets those of its own length, and those that are one letter shorter.
    keys = F.concat(_piece_keys(F.col("form"), F.col("n"), (0,)), _piece_keys(F.col("form"), F.col("n") - 1, (0, 1)))
    asked = long.select(F.col("form").alias("b"), F.col("digits").alias("db"), F.explode(F.array_distinct(keys)).alias("key_b"))
    same = (F.col("key") == F.col("key_b")) & (F.col("da") == F.col("db"))
    differ = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return own.join(asked, same).where(differ).select("a", "b").distinct().where(one_error_apart(F.col("a"), F.col("b")))
