"""Column expressions for the configured cities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.columns import ColumnOrName, evaluate_once, nested_lit
from perkmill.functions.text import normalize_tai
from perkmill.settings import City

# Suffixes that follow a city (市) or county (縣) name in an address.
CITY_SUFFIXES = ("市", "縣")

_CITY_TYPE = "struct<city_key:string,city_name:string,quota:int>"


def cities_array(cities: Sequence[City]) -> Column:
    """Return the cities as an array of ``city_key, city_name, quota`` structs."""
    return nested_lit([city._asdict() for city in cities], f"array<{_CITY_TYPE}>")


def city_by_key(cities: Sequence[City], key: ColumnOrName = "city_key") -> Column:
    """Look up a city struct by key, returning null for an unknown key."""
    by_key = nested_lit(
        {city.city_key: city._asdict() for city in cities}, f"map<string,{_CITY_TYPE}>"
    )
    return F.try_element_at(by_key, key)


def explode_cities(df: DataFrame, cities: Sequence[City]) -> DataFrame:
    """Repeat each row once per city, adding ``city_key``, ``city_name`` and ``quota``."""
    return df.select("*", F.inline(cities_array(cities)))


def get_max_quota(cities: Sequence[City]) -> int:
    return max((city.quota for city in cities), default=0)


def mentioned_city_keys(text: ColumnOrName, cities: Sequence[City]) -> Column:
    """Return the sorted keys of the cities whose name occurs in the text."""
    matched_cities = evaluate_once(
        normalize_tai(text),
        lambda normalized: F.filter(
            cities_array(cities), lambda c: normalized.contains(c["city_name"])
        ),
    )
    return F.sort_array(matched_cities["city_key"])


def official_name_position(address: Column, city_name: Column) -> Column:
    """Return the first position of the city name followed by 市 or 縣 in the address, or null."""
    positions = [
        F.position(F.concat(city_name, F.lit(suffix)), address)
        for suffix in CITY_SUFFIXES
    ]
    return F.least(*(F.when(position > 0, position) for position in positions))


def address_city_key(address: ColumnOrName, cities: Sequence[City]) -> Column:
    """Return the key of the city whose official name appears first in the address, or null."""

    def match_city(city: Column) -> Column:
        pos = official_name_position(normalize_tai(address), city["city_name"])
        return F.when(
            pos.isNotNull(),
            F.struct(pos.alias("at"), city["city_key"].alias("city_key")),
        )

    return F.array_min(F.transform(cities_array(cities), match_city))["city_key"]
