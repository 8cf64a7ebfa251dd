"""Definitions of the two municipal datasets: weather readings (CSV) and crash reports (JSON Lines)."""

import dataclasses

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from lakesift.functions.casts import SCALAR_TYPES
from lakesift.functions.sql import literal
from lakesift.operators.mapping import Mapping, build_flat_mapping

INPUT_FOLDER = "data/input"
OUTPUT_FOLDER = "data/output"
TABLE_PREFIX = "demo_"

# Columns of a weather station export, in header order, with the source types the conversion expects.
WEATHER_COLUMNS = {
    "RowID": "string",
    "DateTime": "string",
    "TempOut": "double",
    "HiTemp": "double",
    "LowTemp": "double",
    "OutHum": "long",
    "DewPt": "double",
    "WindSpeed": "long",
    "WindDir": "string",
    "WindRun": "double",
    "HiSpeed": "long",
    "HiDir": "string",
    "WindChill": "double",
    "HeatIndex": "double",
    "THWIndex": "double",
    "Bar": "double",
    "Rain": "long",
    "RainRate": "long",
    "HeatDD": "double",
    "CoolDD": "long",
    "InTemp": "double",
    "InHum": "long",
    "InDew": "double",
    "InHeat": "double",
    "InEMC": "double",
    "InAirDensity": "double",
    "WindSamp": "long",
    "WindTx": "long",
    "ISSRecpt": "long",
    "ArcInt": "long",
}

# Fields of a crash report, in document order, with their types. All arrays have string elements.
REPORT_FIELDS = {
    "vehicle4": "string",
    "contrfact1": "string",
    "month": "string",
    "weather": "string",
    "fatalities": "string",
    "numpassengers": "int",
    "year": "string",
    "injuries": "string",
    "ta_date": "string",
    "zone": "string",
    "vehicle1": "string",
    "vehicle2": "string",
    "vehicle3": "string",
    "lon": "double",
    "vehicle5": "string",
    "contributing_factor": "array",
    "geo_location": {"lat": "double", "lon": "double"},
    "rdconfigur": "array",
    "trafcontrl": "string",
    "ta_time": "string",
    "contrcir4_desc": "string",
    "vehicleconcat2": "string",
    "vehicleconcat3": "string",
    "rdfeature": "string",
    "rdcondition": "string",
    "contrcir2_desc": "string",
    "lightcond": "string",
    "contrcir3_desc": "string",
    "records": "int",
    "contrfact2": "string",
    "fatality": "int",
    "tract": "string",
    "lat": "double",
    "crash_date": "string",
    "vehicle_type": "array",
    "possblinj": "int",
    "rdsurface": "string",
    "tamainid": "int",
    "rdclass": "array",
    "lat2": "double",
    "contrcir1_desc": "string",
    "rdcharacter": "array",
    "location_description": "string",
    "workarea": "string",
    "vehicleconcat1": "string",
    "lon2": "double",
    "numpedestrians": "string",
}


@dataclasses.dataclass(frozen=True)
class Dataset:
    """A dataset whose file names contain ``name_fragment`` and whose first line is ``header`` (empty for JSON Lines).

    ``time_column`` is the output column that holds the event time.
    """

    name: str
    name_fragment: str
    header: str
    schema: StructType
    mapping: Mapping
    time_column: str

    @property
    def folder(self) -> str:
        return f"{INPUT_FOLDER}/{self.name}"

    @property
    def table(self) -> str:
        return TABLE_PREFIX + self.name

    @property
    def has_layout(self) -> str:
        """SQL predicate that matches classified files with this dataset's header."""
        return f"header <=> {literal(self.header)}"


def build_schema(types: dict) -> StructType:
    """Build a Spark schema from a mapping of field names to type names. Nested dictionaries become structs."""

    def to_spark_type(type_spec: str | dict) -> DataType:
        if isinstance(type_spec, dict):
            return build_schema(type_spec)
        return (
            ArrayType(StringType()) if type_spec == "array" else SCALAR_TYPES[type_spec]
        )

    return StructType(
        [
            StructField(name, to_spark_type(type_spec))
            for name, type_spec in types.items()
        ]
    )


WEATHER_TYPES = {name.lower(): type_name for name, type_name in WEATHER_COLUMNS.items()}

WEATHER = Dataset(
    name="weather",
    name_fragment="weather",
    header=",".join(WEATHER_COLUMNS),
    schema=build_schema(WEATHER_TYPES),
    mapping=build_flat_mapping(build_schema(WEATHER_TYPES), arcint="short"),
    time_column="rowid",
)

INCIDENTS = Dataset(
    name="incidents",
    name_fragment="incident",
    header="",
    schema=build_schema(REPORT_FIELDS),
    mapping=build_flat_mapping(build_schema(REPORT_FIELDS)),
    time_column="crash_date",
)

# Ordered by routing priority: a file name that contains both fragments is routed to the weather dataset.
DATASETS = (WEATHER, INCIDENTS)
