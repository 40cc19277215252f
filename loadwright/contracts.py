"""Declarative dataset contracts.

A contract names the source system, the target tables and the column model (business
keys, attributes, measures, and layer-only columns). Everything else in the library
derives its schemas, casts, requests and lineage from these objects.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Logical type names a contract may declare, and the Spark type each one maps to.
LOGICAL_TO_SPARK = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "float": T.DoubleType(),
    "date": T.DateType(),
    "datetime": T.TimestampNTZType(),
    "bit": T.BooleanType(),
}

# Logical type names and the relational column type a warehouse catalog reports for them.
LOGICAL_TO_SQL = {
    "string": "nvarchar",
    "int": "int",
    "float": "float",
    "date": "date",
    "datetime": "datetime",
}

ROLES = ("key", "attribute", "measure", "staging_only", "dbo_only")

MAX_STRING_LENGTH = 255


def base_logical_type(name: str) -> str:
    """Lower-case a declared type name and strip a ``(n)`` length/precision suffix."""
    return re.sub(r"\(.*\)$", "", name.strip().lower()).strip()


def spark_type(logical: str) -> T.DataType:
    """Spark type for a declared logical type; unknown names fall back to string."""
    return LOGICAL_TO_SPARK.get(base_logical_type(logical), T.StringType())


@dataclass(frozen=True)
class ColumnDef:
    name: str
    logical_type: str
    nullable: bool = True
    description: str = ""

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.logical_type)


@dataclass(frozen=True)
class ModelDef:
    business_keys: tuple[ColumnDef, ...]
    attributes: tuple[ColumnDef, ...] = ()
    measures: tuple[ColumnDef, ...] = ()
    staging_only: tuple[ColumnDef, ...] = ()
    dbo_only: tuple[ColumnDef, ...] = ()

    @property
    def columns(self) -> tuple[ColumnDef, ...]:
        """Contract columns in contract order: keys, attributes, measures."""
        return self.business_keys + self.attributes + self.measures

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key_names(self) -> list[str]:
        return [c.name for c in self.business_keys]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, c.nullable) for c in self.columns]
        )


@dataclass(frozen=True)
class SourceDef:
    system: str
    name: str
    contract_name: str
    description: str = ""
    url: str = ""
    parameters: dict = field(default_factory=dict)


@dataclass(frozen=True)
class TableTarget:
    database: str
    schema: str
    table: str
    truncate_before_load: bool = True


@dataclass(frozen=True)
class Contract:
    source: SourceDef
    model: ModelDef
    staging: TableTarget
    final: TableTarget
    medium: str = "DB"

    @property
    def name(self) -> str:
        return self.source.contract_name

    @property
    def staging_source_label(self) -> str:
        """Lineage label written to the staging layer: system, a spaced bar, contract."""
        return f"{self.source.system} | {self.name}"

    @property
    def date_key(self) -> str:
        for c in self.model.business_keys:
            if base_logical_type(c.logical_type) == "date":
                return c.name
        raise ValueError(f"contract {self.name} has no date business key")


def _cols(*spec: tuple) -> tuple[ColumnDef, ...]:
    return tuple(ColumnDef(*s) for s in spec)


# Daily weather archive contract: keys, attribute and measures in contract order.
WEATHER_DAILY = Contract(
    source=SourceDef(
        system="Open-Meteo",
        name="weather_archive",
        contract_name="weather_daily",
        description="Daily historical weather per location",
        url="https://archive-api.open-meteo.com/v1/archive",
        parameters={"timezone_required": True, "lag_days": 5},
    ),
    model=ModelDef(
        business_keys=_cols(("city", "string", False), ("date", "date", False)),
        attributes=_cols(("weather_code", "int")),
        measures=_cols(
            ("temperature_2m_max", "float"),
            ("temperature_2m_min", "float"),
            ("temperature_2m_mean", "float"),
            ("precipitation_sum", "float"),
            ("rain_sum", "float"),
            ("snowfall_sum", "float"),
            ("sunrise", "datetime"),
            ("sunset", "datetime"),
            ("daylight_duration", "float"),
            ("wind_speed_10m_max", "float"),
            ("wind_gusts_10m_max", "float"),
        ),
    ),
    staging=TableTarget("DWH", "stg", "FACT_WEATHER_DAILY"),
    final=TableTarget("DWH", "dbo", "FACT_WEATHER_DAILY"),
)

# Daily EUR reference-rate contract.
EZB_FX = Contract(
    source=SourceDef(
        system="ECB",
        name="ecb_exchange_rates",
        contract_name="ezb_fx",
        description="Daily euro foreign exchange reference rates",
        url="https://data-api.ecb.europa.eu/service/data/EXR",
        parameters={
            "base_currency": "EUR",
            "currencies": ("USD", "GBP"),
            "frequency": "D",
        },
    ),
    model=ModelDef(
        business_keys=_cols(("date", "date", False), ("currency", "string", False)),
        attributes=_cols(("base_currency", "string", False)),
        measures=_cols(("exchange_rate", "float")),
    ),
    staging=TableTarget("DWH", "stg", "FACT_EZB_FX"),
    final=TableTarget("DWH", "dbo", "FACT_EZB_FX"),
)

# Variables the weather request asks for: attributes and measures, less location and date.
REQUEST_EXCLUDED = ("city", "latitude", "longitude", "date")


def weather_request_variables(contract: Contract = WEATHER_DAILY) -> list[str]:
    return [
        c.name
        for c in contract.model.attributes + contract.model.measures
        if c.name not in REQUEST_EXCLUDED
    ]
