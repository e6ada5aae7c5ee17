"""Builders of small input tables with the delivered schemas. The values are
made up for the tests."""

import datetime as dt

MEASUREMENT_SCHEMA = ("fila bigint, departamento string, municipio string, fecha string, propiedad_observada string, "
                      "resultado string, unidad_del_resultado string, nombre_del_punto_de_monitoreo string, "
                      "latitud string, longitud string, archivo string, recibido timestamp_ntz")

CSV_SCHEMA = ("fila bigint, nit string, nombre string, departamento_prestacion string, municipio_prestacion string, "
              "departamento_domicilio string, municipio_domicilio string, servicio string, estado string, "
              "clasificacion string, direccion string, telefono string, email string, tipo_inscripcion string, "
              "representante_legal string")

API_SCHEMA = ("registro bigint, nombre string, departamento_prestacion string, municipio_prestacion string, "
              "departamento_domicilio string, municipio_domicilio string, servicio string, estado string, "
              "clasificacion string")


def sample(fila, dep="Meta", mun="Villa Uno", fecha="2024-01-10", par="pH", res="7.0", unit="U pH", point="P1",
           lat="4.0", lon="-73.0", archivo="f1.csv", recibido=dt.datetime(2024, 1, 12, 8, 0)):
    return (fila, dep, mun, fecha, par, res, unit, point, lat, lon, archivo, recibido)


def measurements(spark, rows):
    return spark.createDataFrame(rows, MEASUREMENT_SCHEMA)


def registry_row(fila, nit="800000001", nombre="Aguas del Río", dep="Meta", mun="Villa Uno", dep_dom=None,
                 mun_dom=None, servicio="Acueducto", estado="Operativa", clasif="Pequeño", direccion="Calle 1",
                 telefono="3001234567", email="p1@example.com"):
    return (fila, nit, nombre, dep, mun, dep_dom, mun_dom, servicio, estado, clasif, direccion, telefono, email,
            None, None)


def api_row(registro, nombre="Aguas del Río", dep="Meta", mun="Villa Uno", dep_dom=None, mun_dom=None,
            servicio="Acueducto", estado="Operativa", clasif="Pequeño"):
    return (registro, nombre, dep, mun, dep_dom, mun_dom, servicio, estado, clasif)
