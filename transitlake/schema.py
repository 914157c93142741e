"""Declared layout of the raw feed and of the eight network tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed tables, the file each one is exported as, and the columns the jobs read.
RAW_TABLES = {
    "agency": ("agency.txt", ["agency_id", "agency_name", "agency_url"]),
    "calendar": ("calendar.txt", ["service_id", "monday", "sunday"]),
    "routes": ("routes.txt", ["route_id", "route_short_name", "route_long_name",
                              "route_desc", "route_type", "agency_id"]),
    "fare_rules": ("fare_rules.txt", ["fare_id", "route_id"]),
    "itinerario": ("itinerario.csv", ["servico", "tipo_rota"]),
    "stops": ("stops.txt", ["stop_id", "stop_name", "parent_station", "platform_code"]),
    "stop_times": ("stop_times.txt", ["trip_id", "stop_id", "stop_sequence"]),
    "fare_attributes": ("fare_attributes.txt", ["fare_id", "price", "agency_id"]),
    "trips": ("trips.txt", ["trip_id", "trip_headsign", "direction_id", "route_id",
                            "service_id"]),
    "frequencies": ("frequencies.txt", ["trip_id", "start_time", "end_time"]),
}

# Types the raw columns are read as when the source carries no types (CSV).
RAW_TYPES = {
    "agency_id": "bigint",
    "monday": "int",
    "tuesday": "int",
    "wednesday": "int",
    "thursday": "int",
    "friday": "int",
    "saturday": "int",
    "sunday": "int",
    "stop_sequence": "int",
    "direction_id": "int",
    "headway_secs": "int",
    "shape_dist_traveled": "double",
    "stop_lat": "double",
    "stop_lon": "double",
}


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()

# The eight network tables, in load order (parents before children).
NETWORK_SCHEMAS = {
    "consorcio": _struct([("id_consorcio", L), ("nome_consorcio", S), ("site", S)]),
    "escala": _struct([("id_escala", S), ("seg_sex", I), ("sab_dom", I)]),
    "pontos_de_onibus": _struct([("id_ponto", S), ("nome_ponto", S),
                                 ("ponto_mais_proximo", S), ("cod_plataforma", S)]),
    "tarifa": _struct([("id_tarifa", S), ("valor", T.DecimalType(10, 2))]),
    "linha": _struct([("id_linha", S), ("numero_linha", S), ("nome_linha", S),
                      ("descricao", S), ("tipo", S), ("fk_id_consorcio", L),
                      ("fk_id_tarifa", S)]),
    "viagem": _struct([("id_viagem", S), ("nome_destino", S), ("sentido", I),
                       ("fk_id_linha", S), ("fk_id_escala", S), ("hora_inicio", S),
                       ("hora_fim", S)]),
    "pontos_de_parada": _struct([("fk_id_viagem", S), ("fk_id_ponto", S), ("sequencia", I)]),
    "tarifa_consorcio": _struct([("fk_id_consorcio", L), ("fk_id_tarifa", S)]),
}

LOAD_ORDER = ["consorcio", "escala", "pontos_de_onibus", "tarifa", "linha", "viagem",
              "pontos_de_parada", "tarifa_consorcio"]

# Declared primary keys.
PRIMARY_KEYS = {
    "consorcio": ["id_consorcio"],
    "escala": ["id_escala"],
    "tarifa": ["id_tarifa"],
    "linha": ["id_linha"],
    "viagem": ["id_viagem"],
    "pontos_de_onibus": ["id_ponto"],
    "pontos_de_parada": ["fk_id_viagem", "fk_id_ponto"],
    "tarifa_consorcio": ["fk_id_consorcio", "fk_id_tarifa"],
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("linha", "fk_id_consorcio", "consorcio", "id_consorcio"),
    ("linha", "fk_id_tarifa", "tarifa", "id_tarifa"),
    ("viagem", "fk_id_linha", "linha", "id_linha"),
    ("viagem", "fk_id_escala", "escala", "id_escala"),
    ("pontos_de_parada", "fk_id_viagem", "viagem", "id_viagem"),
    ("pontos_de_parada", "fk_id_ponto", "pontos_de_onibus", "id_ponto"),
    ("tarifa_consorcio", "fk_id_consorcio", "consorcio", "id_consorcio"),
    ("tarifa_consorcio", "fk_id_tarifa", "tarifa", "id_tarifa"),
]

# Raw table and column that each key or reference column is taken from.
RAW_ORIGINS = {
    "consorcio.id_consorcio": ("agency", "agency_id"),
    "consorcio.nome_consorcio": ("agency", "agency_name"),
    "escala.id_escala": ("calendar", "service_id"),
    "tarifa.id_tarifa": ("fare_attributes", "fare_id"),
    "linha.id_linha": ("routes", "route_id"),
    "linha.fk_id_consorcio": ("routes", "agency_id"),
    "linha.fk_id_tarifa": ("fare_rules", "fare_id"),
    "viagem.id_viagem": ("trips", "trip_id"),
    "viagem.fk_id_linha": ("trips", "route_id"),
    "viagem.fk_id_escala": ("trips", "service_id"),
    "pontos_de_onibus.id_ponto": ("stops", "stop_id"),
    "pontos_de_parada.fk_id_viagem": ("stop_times", "trip_id"),
    "pontos_de_parada.fk_id_ponto": ("stop_times", "stop_id"),
    "tarifa_consorcio.fk_id_consorcio": ("fare_attributes", "agency_id"),
    "tarifa_consorcio.fk_id_tarifa": ("fare_attributes", "fare_id"),
}

# Declared maximum text length of the stored character columns.
MAX_TEXT_LENGTH = 255

# Raw text columns that are stored in a 255-character column, or are matched
# with one, per raw table.  The routes' own fare ids are stale and not checked.
LENGTH_CHECKED = [
    ("agency", "agency_name"),
    ("agency", "agency_url"),
    ("calendar", "service_id"),
    ("routes", "route_id"),
    ("routes", "route_short_name"),
    ("routes", "route_long_name"),
    ("routes", "route_desc"),
    ("routes", "route_type"),
    ("fare_attributes", "fare_id"),
    ("fare_rules", "fare_id"),
    ("fare_rules", "route_id"),
    ("trips", "trip_id"),
    ("trips", "trip_headsign"),
    ("trips", "route_id"),
    ("trips", "service_id"),
    ("stops", "stop_id"),
    ("stops", "stop_name"),
    ("stops", "parent_station"),
    ("stops", "platform_code"),
    ("stop_times", "trip_id"),
    ("stop_times", "stop_id"),
    ("frequencies", "trip_id"),
    ("itinerario", "servico"),
    ("itinerario", "tipo_rota"),
]
# Raw columns that feed a DECIMAL(10,2) column.
DECIMAL_CHECKED = [("fare_attributes", "price")]
# Raw columns that must be service times H:MM:SS.
TIME_CHECKED = [("frequencies", "start_time"), ("frequencies", "end_time")]
