"""Business rules of the water, sewer and waste-services warehouse.

The generic operators take rules as arguments; this module holds the values
that the Colombian water-services data needs. Keeping them together makes the
pipelines readable and lets a caller swap a catalogue or a range.
"""

from __future__ import annotations

import datetime as dt

# Date used when a job is run without an explicit as-of date. Production runs
# pass the run date; the default keeps results reproducible.
DEFAULT_AS_OF = dt.date(2026, 12, 31)

# Earliest sample date accepted by the measurement cleaner.
FIRST_SAMPLE_DATE = dt.date(2000, 1, 1)

# The department catalogue: normalised names (accents folded, upper case) of
# the departments a place must belong to. Spellings outside it (for example
# "LA GUAJIRA" or "BOGOTA, D.C.") are rejected by the cleaners.
DEPARTMENTS = (
    "AMAZONAS", "ANTIOQUIA", "ARAUCA", "ATLANTICO", "BOLIVAR", "BOYACA", "CALDAS",
    "CAQUETA", "CASANARE", "CAUCA", "CESAR", "CHOCO", "CORDOBA", "CUNDINAMARCA",
    "GUAINIA", "GUAJIRA", "GUAVIARE", "HUILA", "MAGDALENA", "META", "NARINO",
    "NORTE DE SANTANDER", "PUTUMAYO", "QUINDIO", "RISARALDA", "SAN ANDRES Y PROVIDENCIA",
    "SANTANDER", "SUCRE", "TOLIMA", "VALLE DEL CAUCA", "VAUPES", "VICHADA", "BOGOTA D.C.",
)

# Sentinel written where a provider attribute is unknown.
UNKNOWN = "DESCONOCIDO"

# Bounding box of the country: latitude and longitude ranges, inclusive.
LAT_RANGE = (-5.0, 15.0)
LON_RANGE = (-82.0, -66.0)

# Plausible ranges of measurement values, by normalised parameter name.
PH_RANGE = (0.0, 14.0)
CHLORINE_RANGE = (0.0, 5.0)
NON_NEGATIVE_PARAMETERS = ("TURBIDEZ", "CONDUCTIVIDAD", "DUREZA", "ALCALINIDAD")

# Lateness bound of the streaming jobs: a row is on time when it arrives no
# later than this many days after 00:00 of its sample day.
ON_TIME_DAYS = 31

# Service mapping of the strict provider cleaner: first substring that the
# upper-cased service contains wins.
SERVICE_RULES = (("ACUED", "ACUEDUCTO"), ("ALCANT", "ALCANTARILLADO"), ("ASEO", "ASEO"))

# Status mapping of the strict provider cleaner.
OPERATING_STATUSES = ("OPERATIVA", "EN OPERACION", "EN OPERACIÓN", "ACTIVA")
SUSPENDED_PREFIX = "SUSPEN"

# Substrings that classify merged providers in the per-municipality counts.
SERVICE_COUNT_PATTERNS = (("acueducto_total", "ACUED"), ("alcantarillado_total", "ALCANT"), ("aseo_total", "ASEO"))
STATUS_COUNT_PATTERNS = (("operativos_total", "OPER"), ("suspendidos_total", "SUSP"))

# Tokens that delivered CSV files use for a missing value.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Delivered column names of the two CSV kinds, after header normalisation.
MEASUREMENT_CSV_COLUMNS = (
    "departamento", "municipio", "fecha", "propiedad_observada", "resultado",
    "unidad_del_resultado", "nombre_del_punto_de_monitoreo", "latitud", "longitud",
)
PROVIDER_CSV_COLUMNS = (
    "nit", "nombre", "departamento_prestacion", "municipio_prestacion", "departamento_domicilio",
    "municipio_domicilio", "servicio", "estado", "clasificacion", "direccion", "telefono", "email",
)
PROVIDER_API_FIELDS = (
    "nombre", "departamento_prestacion", "municipio_prestacion", "departamento_domicilio",
    "municipio_domicilio", "servicio", "estado", "clasificacion",
)

# Columns left out of categorical profiling: exact names, and substrings.
PROFILE_EXCLUDED_NAMES = (
    "DEPARTAMENTO_PRESTACION", "MUNICIPIO_PRESTACION", "SERVICIO", "DEPARTAMENTO_DOMICILIO",
    "MUNICIPIO_DOMICILIO", "DIRECCION", "EMAIL", "TIPO_INSCRIPCION", "REPRESENTANTE_LEGAL", "TELEFONO",
)
PROFILE_EXCLUDED_SUBSTRINGS = ("DEPARTAMENTO", "MUNICIPIO", "DIRECCION", "EMAIL", "TELEFONO")
