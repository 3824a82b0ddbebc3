"""Declared schemas of the twelve operational source tables.

Ids are ``long``, money is ``decimal``, times are ``timestamp_ntz`` (no zone,
microseconds).  Every table carries ``last_update``, the time the row was
written.  ``rental`` and ``renter`` are change feeds: a key may appear again
with a later ``last_update``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "rental": _schema(
        ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
        ("return_date", _TS), ("staff_id", _L), ("last_update", _TS),
    ),
    "payment": _schema(
        ("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
        ("amount", T.DecimalType(5, 2)), ("payment_date", _TS), ("last_update", _TS),
    ),
    "inventory": _schema(
        ("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _TS),
    ),
    "renter": _schema(
        ("customer_id", _L), ("store_id", _L), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("address", _S), ("address2", _S), ("district", _S), ("city_id", _L),
        ("postal_code", _S), ("phone", _S), ("active", _I), ("create_date", _TS),
        ("last_update", _TS),
    ),
    "city": _schema(
        ("city_id", _L), ("city", _S), ("country_id", _L), ("country", _S), ("last_update", _TS),
    ),
    "film": _schema(
        ("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
        ("language_id", _L), ("language", _S), ("original_language_id", _L),
        ("original_language", _S), ("rental_duration", _I), ("rental_rate", T.DecimalType(4, 2)),
        ("length", _I), ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
        ("special_features", _S), ("last_update", _TS),
    ),
    "category": _schema(("category_id", _L), ("name", _S), ("last_update", _TS)),
    "film_category": _schema(("film_id", _L), ("category_id", _L), ("last_update", _TS)),
    "actor": _schema(
        ("actor_id", _L), ("first_name", _S), ("last_name", _S), ("last_update", _TS),
    ),
    "film_actor": _schema(("film_id", _L), ("actor_id", _L), ("last_update", _TS)),
    "store": _schema(
        ("store_id", _L), ("manager_staff_id", _L), ("address", _S), ("address2", _S),
        ("district", _S), ("city_id", _L), ("postal_code", _S), ("phone", _S),
        ("last_update", _TS),
    ),
    "staff": _schema(
        ("staff_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("store_id", _L), ("active", _I), ("username", _S), ("last_update", _TS),
    ),
}

# The twelve source tables in extract order.
SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
