"""The test-data folders, and small source tables built row by row for hand-computed cases.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

from marquee.sources.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2023, 1, 1, 0, 0)


def data_dir(sf: str) -> str:
    """A folder of source tables below $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame with the declared schema of ``name``; missing values are NULL, last_update T0."""
    schema = SOURCE_SCHEMAS[name]
    data = []
    for r in rows:
        full = {"last_update": T0, **r}
        data.append(tuple(full.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema)


def ts(day: int, hour: int = 0, month: int = 1, year: int = 2023) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def money(x: str) -> Decimal:
    return Decimal(x)


def small_world(spark, **overrides):
    """One store, two staff, two customers, two films, three copies; override any table."""
    rows = {
        "city": [
            {"city_id": 1, "city": "Lakeside ", "country_id": 1, "country": "Utopia"},
            {"city_id": 2, "city": "Hilltop", "country_id": 1, "country": "Utopia"},
        ],
        "store": [
            {"store_id": 1, "manager_staff_id": 1, "address": "1 Main", "district": "D", "city_id": 1, "phone": "1"},
            {"store_id": 2, "manager_staff_id": 2, "address": "2 Main", "district": "D", "city_id": 2, "phone": "2"},
        ],
        "staff": [
            {"staff_id": 1, "first_name": "ANN", "last_name": "LEE", "email": "a@x.test", "store_id": 1, "active": 1, "username": "a"},
            {"staff_id": 2, "first_name": "BO", "last_name": "KIM", "email": None, "store_id": 2, "active": 2, "username": "b"},
        ],
        "renter": [
            {"customer_id": 1, "store_id": 1, "first_name": "MARY-ANN", "last_name": "O'NEIL", "email": None,
             "address": "3 Elm", "district": "D", "city_id": 1, "phone": "3", "active": 1, "create_date": ts(1)},
            {"customer_id": 2, "store_id": 1, "first_name": "JO", "last_name": "DOE", "email": "j@x.test",
             "address": "4 Elm", "district": "D", "city_id": 2, "phone": "4", "active": 0, "create_date": ts(1)},
        ],
        "film": [
            {"film_id": 1, "title": "AMBER RIVER", "language_id": 1, "language": "English", "rental_duration": 3,
             "rental_rate": money("2.99"), "replacement_cost": money("19.99"), "rating": "PG"},
            {"film_id": 2, "title": "QUIET HILL", "language_id": 1, "language": "English", "rental_duration": 5,
             "rental_rate": money("0.99"), "replacement_cost": money("9.99"), "rating": None},
        ],
        "inventory": [
            {"inventory_id": 1, "film_id": 1, "store_id": 1},
            {"inventory_id": 2, "film_id": 2, "store_id": 1},
            {"inventory_id": 3, "film_id": 1, "store_id": 2},
        ],
        "category": [{"category_id": 1, "name": "Drama"}, {"category_id": 2, "name": "Comedy"}],
        "film_category": [{"film_id": 1, "category_id": 1}, {"film_id": 2, "category_id": 2}],
        "actor": [{"actor_id": 1, "first_name": "MARY-ANN", "last_name": "O'NEIL"}],
        "film_actor": [{"film_id": 1, "actor_id": 1}],
        "rental": [],
        "payment": [],
    }
    rows.update(overrides)
    return {name: table(spark, name, r) for name, r in rows.items()}
