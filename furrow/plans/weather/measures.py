"""Weather measures used in the study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Maps datatype codes to column names: cooling and heating degree days, precipitation, and mean,
# maximum and minimum temperature.
DATATYPES = {
    code: code.lower() for code in ("CLDD", "HTDD", "PRCP", "TAVG", "TMAX", "TMIN")
}
WEATHER_COLUMNS = list(DATATYPES.values())


def unpivot_measures(panel: DataFrame, value_name: str) -> DataFrame:
    """Unpivot a weather panel to one row per county, census year and ``datatype``, keeping nulls."""
    measures = [col(name).alias(code) for code, name in DATATYPES.items()]
    return panel.unpivot(["fips", "census_year"], measures, "datatype", value_name)
