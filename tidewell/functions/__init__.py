"""Column expressions: label clean-up, date parsing, numeric helpers,
reproducible random draws and tokenisers.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from tidewell.functions.labels import normalize_label, trim_unicode
from tidewell.functions.dates import parse_date_text
from tidewell.functions.numeric import (
    clean_double, energy_demand, magnitude,
)

__all__ = [
    "normalize_label", "trim_unicode", "parse_date_text", "clean_double",
    "energy_demand", "magnitude",
    
]
