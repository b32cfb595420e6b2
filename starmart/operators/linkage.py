"""People registered more than once, found by misspelt names.

Two names that differ by at most two changes, cut in three, share at least
one of the pieces, and at nearly the same place.  So names meet only over a
birth date and an equal piece, and the edit distance decides about those few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import tidy
from starmart.operators.components import components
from starmart.sources.workspace import materialize

MAX_CHANGES = 2


def _piece(name: str, start, size) -> Column:
    """Characters of ``name`` from the 0-based place ``start``."""
    return F.substring(F.col(name), start + 1, size)


def _pieces(name: str, parts: int) -> Column:
    """(length, part, piece) for each of the ``parts`` pieces of a name; the last takes what is left over."""
    length, size = F.length(name), F.floor(F.length(name) / parts).cast("int")
    return F.array(*[F.struct(length.alias("length"), F.lit(i).alias("part"),
                              _piece(name, size * i, size if i < parts - 1 else length).alias("piece"))
                     for i in range(parts)])


def _probes(name: str, changes: int) -> Column:
    """(length, part, piece) for all places at which a piece of a name no longer than this one can lie in it.

    With ``changes`` changes in all, a piece before which i pieces were
    changed has moved by at most i places, and by no more than what the
    changes behind it leave of the difference in length.
    """
    out = []
    for shorter in range(changes + 1):
        length = F.length(name) - shorter
        size = F.floor(length / (changes + 1)).cast("int")
        for i in range(changes + 1):
            width = size if i < changes else length - size * i
            for move in range(max(-i, shorter - (changes - i)), min(i, shorter + (changes - i)) + 1):
                probe = F.struct(length.alias("length"), F.lit(i).alias("part"), _piece(name, size * i + move, width).alias("piece"))
                out.append(F.when((size > 0) & (size * i + move >= 0), probe))
    return F.array_compact(F.array(*out))


def similar_names(forms: DataFrame, changes: int = MAX_CHANGES) -> DataFrame:
    """(node, root): pairs of ``forms`` (id, group, name) of one group whose names differ by at most ``changes`` changes.

    Names must have more than ``changes`` characters.
    """
    held = forms.select("group", F.col("id").alias("root"), F.col("name").alias("other"),
                        F.explode(_pieces("name", changes + 1)).alias("p")).select("*", "p.*").drop("p")
    asked = forms.select("group", F.col("id").alias("node"), "name", F.explode(_probes("name", changes)).alias("p")).select(
        "*", "p.*").drop("p")
    near = F.levenshtein(F.col("name"), F.col("other"), changes) >= 0  # -1 where there are more changes
    return asked.join(held, ["group", "length", "part", "piece"]).where((F.col("node") != F.col("root")) & near).select("node", "root")


def match_customers(customers: DataFrame, changes: int = MAX_CHANGES) -> DataFrame:
    """(CustomerID, person_id, records): which silver customers are one person.

    Customers are linked when they share a birth date and their scrubbed,
    lower-case names differ by at most ``changes`` characters inserted,
    deleted or replaced; those without a birth date or either name are linked
    to nobody.  A person is everyone linked directly or through others, and
    goes by their smallest CustomerID.  Equal names are merged before any
    are compared, so a name shared by very many customers is compared once.
    """
    first, last = tidy("FirstName"), tidy("LastName")
    named = customers.select("CustomerID", F.when(first.isNotNull() & last.isNotNull(), F.col("DOB")).alias("group"),
                             F.lower(F.concat(first, F.lit(" "), last)).alias("name"))
    forms = (named.where("group is not null").groupBy("group", "name")
                  .agg(F.min("CustomerID").alias("first"), F.count(F.lit(1)).alias("n")))
    forms = materialize(forms.withColumn("id", F.monotonically_increasing_id()), "names")
    roots = components(similar_names(forms, changes)).withColumnRenamed("node", "id")
    placed = materialize(forms.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "people")
    people = placed.groupBy("root").agg(F.min("first").alias("person_id"), F.sum("n").alias("records"))
    found = placed.select("group", "name", "root").join(people, "root").drop("root")
    return named.join(found, ["group", "name"], "left").select(
        "CustomerID", F.coalesce("person_id", "CustomerID").alias("person_id"), F.coalesce("records", F.lit(1)).alias("records"))
