"""Reference SQL for the network jobs, written for DuckDB.

Each constant states, in plain SQL over the raw feed tables registered as
views under their own names, what one job returns.  The tests run the
constant in DuckDB and the job in Spark and compare the rows, so every job is
checked against an independent statement of its meaning.

Jobs whose answer depends on export row order inside a large table (the first
visit of a trip to a stop) have no constant: SQL over a plain view has no row
order.  The calendar's second-row patch relies on ``row_number() OVER ()``
following file order, which holds for the small calendar file.
"""

# The eight network tables as common table expressions.
NETWORK_CTES = r"""
consorcio AS (
  SELECT CAST(agency_id AS BIGINT) AS id_consorcio, agency_name AS nome_consorcio,
         agency_url AS site
  FROM agency),
escala_pos AS (
  SELECT service_id, monday, sunday, row_number() OVER () AS rn FROM calendar),
escala AS (
  SELECT service_id AS id_escala, CAST(monday AS INTEGER) AS seg_sex,
         CAST(CASE WHEN rn = 2 THEN 1 ELSE sunday END AS INTEGER) AS sab_dom
  FROM escala_pos),
tarifa AS (
  SELECT fare_id AS id_tarifa,
         CASE WHEN regexp_matches(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?[0-9]+(\.[0-9]{0,2})?$')
              THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
         END AS valor
  FROM fare_attributes),
tarifa_consorcio AS (
  SELECT CAST(agency_id AS BIGINT) AS fk_id_consorcio, fare_id AS fk_id_tarifa
  FROM fare_attributes),
linha AS (
  SELECT r.route_id AS id_linha, r.route_short_name AS numero_linha,
         r.route_long_name AS nome_linha, r.route_desc AS descricao,
         coalesce(t.tipo_rota, CAST(r.route_type AS VARCHAR)) AS tipo,
         CAST(r.agency_id AS BIGINT) AS fk_id_consorcio, fr.fare_id AS fk_id_tarifa
  FROM routes r
  LEFT JOIN fare_rules fr ON fr.route_id = r.route_id
  LEFT JOIN (SELECT DISTINCT servico, tipo_rota FROM itinerario) t
         ON t.servico = r.route_short_name),
windows AS (
  SELECT trip_id,
         CASE WHEN regexp_matches(start_time, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
              THEN lpad(CAST(CAST(split_part(start_time, ':', 1) AS HUGEINT) % 24 AS VARCHAR), 2, '0')
                   || ':' || split_part(start_time, ':', 2)
              ELSE '00:00' END AS hora_inicio,
         CASE WHEN regexp_matches(end_time, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
              THEN lpad(CAST(CAST(split_part(end_time, ':', 1) AS HUGEINT) % 24 AS VARCHAR), 2, '0')
                   || ':' || split_part(end_time, ':', 2)
              ELSE '00:00' END AS hora_fim
  FROM frequencies),
viagem AS (
  SELECT t.trip_id AS id_viagem, t.trip_headsign AS nome_destino,
         CAST(t.direction_id AS INTEGER) AS sentido, t.route_id AS fk_id_linha,
         t.service_id AS fk_id_escala,
         coalesce(w.hora_inicio, '00:00') AS hora_inicio, coalesce(w.hora_fim, '00:00') AS hora_fim
  FROM trips t LEFT JOIN windows w ON w.trip_id = t.trip_id),
pontos_de_onibus AS (
  SELECT stop_id AS id_ponto, stop_name AS nome_ponto, parent_station AS ponto_mais_proximo,
         platform_code AS cod_plataforma
  FROM stops),
visit_pairs AS (
  SELECT DISTINCT trip_id AS fk_id_viagem, stop_id AS fk_id_ponto FROM stop_times)
"""


def _with(body: str) -> str:
    return "WITH" + NETWORK_CTES + body


BUILD_AGENCIES = _with("SELECT * FROM consorcio")
BUILD_CALENDARS = _with("SELECT * FROM escala")
BUILD_FARES = _with("SELECT * FROM tarifa")
BUILD_AGENCY_FARES = _with("SELECT * FROM tarifa_consorcio")
BUILD_STOPS = _with("SELECT * FROM pontos_de_onibus")
BUILD_LINES = _with("SELECT * FROM linha")
BUILD_TRIPS = _with("SELECT * FROM viagem")

LINES_PER_AGENCY = _with("""
SELECT c.nome_consorcio, CAST(count(l.numero_linha) AS BIGINT) AS total_linhas
FROM linha l JOIN consorcio c ON c.id_consorcio = l.fk_id_consorcio
GROUP BY c.nome_consorcio ORDER BY total_linhas DESC""")

LINE_NUMBERS_PER_AGENCY = _with("""
SELECT c.nome_consorcio, CAST(count(p.numero_linha) AS BIGINT) AS total_linhas
FROM (SELECT DISTINCT numero_linha, fk_id_consorcio FROM linha) p
JOIN consorcio c ON c.id_consorcio = p.fk_id_consorcio
GROUP BY c.nome_consorcio""")

TRIPS_PER_AGENCY = _with("""
SELECT c.nome_consorcio, CAST(count(v.id_viagem) AS BIGINT) AS total_viagens
FROM consorcio c JOIN linha l ON c.id_consorcio = l.fk_id_consorcio
JOIN viagem v ON v.fk_id_linha = l.id_linha
GROUP BY c.nome_consorcio ORDER BY total_viagens DESC""")

LINES_PER_PRICE = _with("""
SELECT CAST(t.valor AS DOUBLE) AS valor, CAST(count(*) AS BIGINT) AS total_linhas
FROM (SELECT DISTINCT id_linha, fk_id_tarifa FROM linha) p
JOIN tarifa t ON t.id_tarifa = p.fk_id_tarifa
GROUP BY t.valor ORDER BY t.valor NULLS FIRST""")

AVERAGE_FARE = _with("""
SELECT round(avg(valor), 6) AS media_valor FROM tarifa""")

_TYPE_LABEL = """CASE lower(strip_accents(tipo))
      WHEN 'regular' THEN 'Regular' WHEN 'brt' THEN 'BRT'
      WHEN '700' THEN 'Especial' WHEN 'frescao' THEN 'Frescão' ELSE tipo END"""

FARES_BY_LINE_TYPE = _with(f"""
SELECT DISTINCT {_TYPE_LABEL} AS tipo_formatado, CAST(t.valor AS DOUBLE) AS valor
FROM linha l JOIN tarifa t ON t.id_tarifa = l.fk_id_tarifa
WHERE l.tipo IS NOT NULL AND l.tipo <> ''
ORDER BY valor NULLS FIRST""")

FARE_OF_LINE = _with("""
SELECT CAST(t.valor AS DOUBLE) AS valor, l.nome_linha, l.numero_linha
FROM linha l JOIN tarifa t ON t.id_tarifa = l.fk_id_tarifa
WHERE lower(strip_accents(l.numero_linha)) = lower(strip_accents('46'))""")

LINES_AT_PRICE = _with("""
SELECT CAST(t.valor AS DOUBLE) AS valor, l.nome_linha, l.numero_linha
FROM linha l JOIN tarifa t ON t.id_tarifa = l.fk_id_tarifa
WHERE t.valor = 4.70""")

LINES_WITHOUT_FARE = _with("""
SELECT l.id_linha, l.nome_linha FROM linha l
WHERE NOT EXISTS (SELECT 1 FROM tarifa t WHERE t.id_tarifa = l.fk_id_tarifa)""")

LINE_STATUS = _with("""
SELECT status_linha, CAST(count(*) AS BIGINT) AS quantidade FROM (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM viagem v WHERE v.fk_id_linha = d.id_linha)
              THEN 'Ativa' ELSE 'Inativa' END AS status_linha
  FROM (SELECT DISTINCT id_linha FROM linha WHERE id_linha IS NOT NULL) d)
GROUP BY status_linha""")

INACTIVE_LINE_COUNT = _with("""
SELECT CAST(count(*) AS BIGINT) AS total FROM linha l
WHERE NOT EXISTS (SELECT 1 FROM viagem v WHERE v.fk_id_linha = l.id_linha)""")

STOP_STATUS = _with("""
SELECT status_ponto, CAST(count(*) AS BIGINT) AS quantidade FROM (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM visit_pairs p
                           WHERE p.fk_id_ponto = d.id_ponto AND p.fk_id_viagem IS NOT NULL)
              THEN 'Ativos' ELSE 'Desativados' END AS status_ponto
  FROM (SELECT DISTINCT id_ponto FROM pontos_de_onibus WHERE id_ponto IS NOT NULL) d)
GROUP BY status_ponto""")

UNSERVED_STOPS = _with("""
SELECT s.id_ponto, s.nome_ponto, CAST(NULL AS VARCHAR) AS fk_id_viagem
FROM pontos_de_onibus s
WHERE NOT EXISTS (SELECT 1 FROM visit_pairs p WHERE p.fk_id_ponto = s.id_ponto)""")

_WEEKEND_LINE_IDS = """
weekend_ids AS (
  SELECT DISTINCT v.fk_id_linha FROM viagem v
  JOIN escala e ON e.id_escala = v.fk_id_escala WHERE e.sab_dom = 1)"""

WEEKEND_LINES = "WITH" + NETWORK_CTES + "," + _WEEKEND_LINE_IDS + """
SELECT DISTINCT l.numero_linha, l.nome_linha FROM linha l
WHERE l.id_linha IN (SELECT fk_id_linha FROM weekend_ids)"""

LINES_WITHOUT_WEEKEND = "WITH" + NETWORK_CTES + "," + _WEEKEND_LINE_IDS + """
SELECT l.numero_linha, l.nome_linha, l.tipo FROM linha l
WHERE NOT EXISTS (SELECT 1 FROM weekend_ids w WHERE w.fk_id_linha = l.id_linha)
ORDER BY l.numero_linha NULLS FIRST, l.tipo DESC NULLS LAST"""

LINES_WITH_UNSCHEDULED_TRIPS = _with("""
SELECT DISTINCT l.id_linha, l.nome_linha FROM linha l
WHERE l.id_linha IN (SELECT fk_id_linha FROM viagem WHERE fk_id_escala IS NULL)""")

DESTINATIONS = _with("""
SELECT DISTINCT v.sentido, v.nome_destino FROM viagem v
WHERE v.fk_id_linha = (SELECT min(id_linha) FROM linha
                       WHERE lower(strip_accents(numero_linha)) = lower(strip_accents('46')))
ORDER BY v.sentido NULLS FIRST""")

LINES_AT_STOP = _with("""
SELECT DISTINCT l.numero_linha, l.nome_linha, v.nome_destino
FROM linha l JOIN viagem v ON v.fk_id_linha = l.id_linha
WHERE v.id_viagem IN (
  SELECT p.fk_id_viagem FROM visit_pairs p JOIN pontos_de_onibus s ON s.id_ponto = p.fk_id_ponto
  WHERE lower(strip_accents(s.nome_ponto)) = lower(strip_accents('Terminal Central')))
ORDER BY l.nome_linha""")

TIMETABLE = _with("""
SELECT l.numero_linha, v.nome_destino, v.sentido, v.hora_inicio, v.hora_fim
FROM linha l JOIN viagem v ON v.fk_id_linha = l.id_linha
WHERE lower(strip_accents(l.numero_linha)) = lower(strip_accents('46'))
ORDER BY v.sentido NULLS FIRST, v.hora_inicio NULLS FIRST, v.hora_fim NULLS FIRST""")

FIRST_TRIPS = _with("""
SELECT * FROM viagem
WHERE fk_id_linha = 'O00000001BA' AND sentido = 0 AND fk_id_escala = 'U_REG'
ORDER BY hora_inicio NULLS FIRST, hora_fim DESC NULLS LAST, id_viagem NULLS FIRST
LIMIT 100""")


def _prefix_lines(prefix: str) -> str:
    return _with(f"""
SELECT numero_linha, nome_linha FROM linha
WHERE starts_with(lower(strip_accents(numero_linha)), lower(strip_accents('{prefix}')))
ORDER BY lower(strip_accents(numero_linha)), lower(strip_accents(nome_linha))""")


EXPERIMENTAL_LINES = _prefix_lines("LECD")
PARTIAL_SERVICE_LINES = _prefix_lines("SP")
VARIANT_SERVICE_LINES = _prefix_lines("SV")
LINES_BY_NUMBER_PREFIX = _prefix_lines("SP")

FIND_STOPS_BY_NAME = _with("""
SELECT id_ponto, nome_ponto, ponto_mais_proximo, cod_plataforma FROM pontos_de_onibus
WHERE lower(strip_accents(nome_ponto)) = lower(strip_accents('Terminal Central'))""")

# Shares in tenths of a percent, rounded half up with integer arithmetic.
_SHARE = "CAST((2000 * {n} + sum({n}) OVER ()) // (2 * sum({n}) OVER ()) AS DOUBLE) / 10"

AGENCY_LINE_SHARES = "WITH lpa AS (" + LINES_PER_AGENCY.replace(
    "ORDER BY total_linhas DESC", "") + f""")
SELECT nome_consorcio, total_linhas, {_SHARE.format(n='total_linhas')} AS percentual,
       printf('%.1f%%', {_SHARE.format(n='total_linhas')}) AS share_label
FROM lpa"""

LINE_STATUS_SHARES = "WITH ls AS (" + LINE_STATUS + f""")
SELECT status_linha, quantidade, {_SHARE.format(n='quantidade')} AS percentual,
       CAST(quantidade AS VARCHAR) || chr(10) || '(' || printf('%.1f%%', {_SHARE.format(n='quantidade')}) || ')' AS label
FROM ls"""

STOP_STATUS_SHARES = "WITH ss AS (" + STOP_STATUS + f""")
SELECT status_ponto, quantidade, {_SHARE.format(n='quantidade')} AS percentual,
       replace(format('{{:,}}', quantidade), ',', '.') || chr(10) || '(' || printf('%.1f%%', {_SHARE.format(n='quantidade')}) || ')' AS label
FROM ss"""

_BRL = "'R$ ' || replace(CAST(CAST({0} AS DECIMAL(18,2)) AS VARCHAR), '.', ',')"

FARE_PRICE_LABELS = "WITH lp AS (" + LINES_PER_PRICE.replace("ORDER BY t.valor NULLS FIRST", "") + f""")
SELECT valor, total_linhas, {_BRL.format('valor')} AS valor_label FROM lp"""

AVERAGE_FARE_LABEL = _with(f"""
SELECT round(avg(valor), 6) AS media_valor,
       {_BRL.format('round(CAST(round(avg(valor), 6) AS DECIMAL(18,6)), 2)')} AS media_label
FROM tarifa""")

FARES_BY_LINE_TYPE_LABELS = "WITH fl AS (" + FARES_BY_LINE_TYPE.replace(
    "ORDER BY valor NULLS FIRST", "") + f""")
SELECT tipo_formatado, valor, {_BRL.format('valor')} AS valor_label FROM fl"""

AUDIT_UNIQUE_AGENCY_NAMES = _with("""
SELECT nome_consorcio, CAST(count(*) AS BIGINT) AS occurrences FROM consorcio
WHERE nome_consorcio IS NOT NULL GROUP BY nome_consorcio HAVING count(*) > 1""")


def _pk(table: str, k1: str, k2: str | None = None) -> str:
    keys = f"{k1}, {k2}" if k2 else k1
    null_test = f"{k1} IS NULL" + (f" OR {k2} IS NULL" if k2 else "")
    return f"""
SELECT '{table}' AS table_name, CAST({k1} AS VARCHAR) AS key_1,
       {f'CAST({k2} AS VARCHAR)' if k2 else 'CAST(NULL AS VARCHAR)'} AS key_2,
       CAST(count(*) AS BIGINT) AS occurrences
FROM {table} GROUP BY {keys} HAVING count(*) > 1 OR {null_test}"""


AUDIT_PRIMARY_KEYS = _with(" UNION ALL ".join([
    _pk("consorcio", "id_consorcio"), _pk("escala", "id_escala"), _pk("tarifa", "id_tarifa"),
    _pk("linha", "id_linha"), _pk("viagem", "id_viagem"), _pk("pontos_de_onibus", "id_ponto"),
    _pk("visit_pairs", "fk_id_viagem", "fk_id_ponto").replace("'visit_pairs'", "'pontos_de_parada'"),
    _pk("tarifa_consorcio", "fk_id_consorcio", "fk_id_tarifa")]))


def _fk(child: str, col: str, parent: str, pcol: str, label: str | None = None) -> str:
    return f"""
SELECT '{label or child}.{col}' AS child, CAST(c.{col} AS VARCHAR) AS missing_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM {child} c WHERE c.{col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})
GROUP BY c.{col}"""


AUDIT_FOREIGN_KEYS = _with(" UNION ALL ".join([
    _fk("linha", "fk_id_consorcio", "consorcio", "id_consorcio"),
    _fk("linha", "fk_id_tarifa", "tarifa", "id_tarifa"),
    _fk("viagem", "fk_id_linha", "linha", "id_linha"),
    _fk("viagem", "fk_id_escala", "escala", "id_escala"),
    _fk("visit_pairs", "fk_id_viagem", "viagem", "id_viagem", "pontos_de_parada"),
    _fk("visit_pairs", "fk_id_ponto", "pontos_de_onibus", "id_ponto", "pontos_de_parada"),
    _fk("tarifa_consorcio", "fk_id_consorcio", "consorcio", "id_consorcio"),
    _fk("tarifa_consorcio", "fk_id_tarifa", "tarifa", "id_tarifa")]))


def _len_check(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE length({col}) > 255) AS BIGINT) AS bad_values FROM {table}")


AUDIT_TYPES = " UNION ALL ".join(
    [_len_check(t, c) for t, c in [
        ("agency", "agency_name"), ("agency", "agency_url"), ("calendar", "service_id"),
        ("routes", "route_id"), ("routes", "route_short_name"), ("routes", "route_long_name"),
        ("routes", "route_desc"), ("routes", "route_type"), ("fare_attributes", "fare_id"),
        ("fare_rules", "fare_id"), ("fare_rules", "route_id"), ("trips", "trip_id"),
        ("trips", "trip_headsign"), ("trips", "route_id"), ("trips", "service_id"),
        ("stops", "stop_id"), ("stops", "stop_name"), ("stops", "parent_station"),
        ("stops", "platform_code"), ("stop_times", "trip_id"), ("stop_times", "stop_id"),
        ("frequencies", "trip_id"), ("itinerario", "servico"), ("itinerario", "tipo_rota")]]
    + [r"""SELECT 'fare_attributes' AS table_name, 'price' AS column_name,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND NOT coalesce(
         regexp_matches(regexp_replace(price, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]{0,2})?$')
         AND TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) IS NOT NULL,
         false)) AS BIGINT) AS bad_values FROM fare_attributes"""]
    + [f"""SELECT 'frequencies' AS table_name, '{c}' AS column_name,
       CAST(count(*) FILTER (WHERE {c} IS NOT NULL
         AND NOT regexp_matches({c}, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')) AS BIGINT) AS bad_values
       FROM frequencies""" for c in ("start_time", "end_time")])


def _count_of(sql: str) -> str:
    return f"(SELECT CAST(count(*) AS BIGINT) FROM ({sql}))"


# Rows each snapshot table receives in a full load, in load order.
LOAD_FEED_SNAPSHOT = _with("""
SELECT 'consorcio' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM consorcio
UNION ALL SELECT 'escala', CAST(count(*) AS BIGINT) FROM escala
UNION ALL SELECT 'pontos_de_onibus', CAST(count(*) AS BIGINT) FROM pontos_de_onibus
UNION ALL SELECT 'tarifa', CAST(count(*) AS BIGINT) FROM tarifa
UNION ALL SELECT 'linha', CAST(count(*) AS BIGINT) FROM linha
UNION ALL SELECT 'viagem', CAST(count(*) AS BIGINT) FROM viagem
UNION ALL SELECT 'pontos_de_parada', CAST(count(*) AS BIGINT) FROM visit_pairs
UNION ALL SELECT 'tarifa_consorcio', CAST(count(*) AS BIGINT) FROM tarifa_consorcio""")

# Rows of each dashboard report, in the order a dashboard load asks for them.
DASHBOARD_SNAPSHOT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {_count_of(sql)} AS row_count"
    for name, sql in [
        ("lines_per_agency", LINES_PER_AGENCY), ("lines_per_price", LINES_PER_PRICE),
        ("line_status", LINE_STATUS), ("lines_without_weekend", LINES_WITHOUT_WEEKEND),
        ("stop_status", STOP_STATUS), ("trips_per_agency", TRIPS_PER_AGENCY),
        ("average_fare", AVERAGE_FARE), ("fares_by_line_type", FARES_BY_LINE_TYPE),
        ("experimental_lines", EXPERIMENTAL_LINES),
        ("partial_service_lines", PARTIAL_SERVICE_LINES),
        ("variant_service_lines", VARIANT_SERVICE_LINES)])

# Findings of each audit.
VALIDATE_FEED = " UNION ALL ".join(
    f"SELECT '{name}' AS audit, {_count_of(sql)} AS findings"
    for name, sql in [
        ("audit_primary_keys", AUDIT_PRIMARY_KEYS),
        ("audit_unique_agency_names", AUDIT_UNIQUE_AGENCY_NAMES),
        ("audit_foreign_keys", AUDIT_FOREIGN_KEYS), ("audit_types", AUDIT_TYPES)])

# The dashboard's headline reports as one table.
HEADLINE_NUMBERS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {item} AS item, CAST({amount} AS DOUBLE) AS amount FROM ({sql})"
    for name, item, amount, sql in [
        ("lines_per_agency", "nome_consorcio", "total_linhas", LINES_PER_AGENCY),
        ("trips_per_agency", "nome_consorcio", "total_viagens", TRIPS_PER_AGENCY),
        ("lines_per_price", "CAST(CAST(valor AS DECIMAL(10,2)) AS VARCHAR)", "total_linhas", LINES_PER_PRICE),
        ("line_status", "status_linha", "quantidade", LINE_STATUS),
        ("stop_status", "status_ponto", "quantidade", STOP_STATUS),
        ("average_fare", "CAST(NULL AS VARCHAR)", "media_valor", AVERAGE_FARE)])

# The default ad-hoc statement (regular line rows per operator) over the stored tables.
ADHOC_REGULAR_LINES_PER_OPERATOR = _with("""
SELECT c.nome_consorcio, count(*) AS linhas
FROM linha l JOIN consorcio c ON c.id_consorcio = l.fk_id_consorcio
WHERE l.tipo = 'regular'
GROUP BY c.nome_consorcio""")

STOPS_PER_LINE = _with("""
SELECT l.numero_linha, v.sentido, CAST(count(DISTINCT p.fk_id_ponto) AS BIGINT) AS total_pontos
FROM visit_pairs p
JOIN (SELECT DISTINCT id_viagem, fk_id_linha, sentido FROM viagem) v ON v.id_viagem = p.fk_id_viagem
JOIN (SELECT DISTINCT id_linha, numero_linha FROM linha) l ON l.id_linha = v.fk_id_linha
WHERE p.fk_id_ponto IS NOT NULL
GROUP BY l.numero_linha, v.sentido
ORDER BY l.numero_linha NULLS FIRST, v.sentido NULLS FIRST""")

BUSIEST_STOPS = _with("""
SELECT r.fk_id_ponto AS id_ponto, n.nome_ponto, r.total_linhas FROM (
  SELECT p.fk_id_ponto, CAST(count(DISTINCT v.fk_id_linha) AS BIGINT) AS total_linhas
  FROM visit_pairs p JOIN viagem v ON v.id_viagem = p.fk_id_viagem
  WHERE p.fk_id_ponto IS NOT NULL AND v.fk_id_linha IS NOT NULL
  GROUP BY p.fk_id_ponto
  ORDER BY total_linhas DESC, p.fk_id_ponto LIMIT 20) r
LEFT JOIN (SELECT id_ponto, min(nome_ponto) AS nome_ponto FROM pontos_de_onibus GROUP BY id_ponto) n
  ON n.id_ponto = r.fk_id_ponto
ORDER BY r.total_linhas DESC, r.fk_id_ponto""")

LINES_PER_OPERATOR_AND_TYPE = _with(f"""
SELECT c.nome_consorcio, {_TYPE_LABEL} AS tipo_formatado, CAST(count(*) AS BIGINT) AS total_linhas
FROM linha l JOIN consorcio c ON c.id_consorcio = l.fk_id_consorcio
GROUP BY c.nome_consorcio, tipo_formatado
ORDER BY total_linhas DESC, c.nome_consorcio, tipo_formatado""")

SERVICE_SPAN_PER_LINE = r"""
WITH w AS (
  SELECT trip_id,
         CASE WHEN regexp_matches(start_time, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
              THEN CAST(split_part(start_time, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(start_time, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(start_time, ':', 3) AS BIGINT) END AS s,
         CASE WHEN regexp_matches(end_time, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
              THEN CAST(split_part(end_time, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(end_time, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(end_time, ':', 3) AS BIGINT) END AS e
  FROM frequencies),
t AS (SELECT DISTINCT trip_id, route_id, service_id FROM trips),
span AS (
  SELECT t.route_id AS fk_id_linha, t.service_id AS fk_id_escala, min(w.s) AS f, max(w.e) AS l,
         CAST(count(*) AS BIGINT) AS janelas
  FROM w JOIN t ON t.trip_id = w.trip_id
  GROUP BY t.route_id, t.service_id)
SELECT fk_id_linha, fk_id_escala,
       CASE WHEN f IS NOT NULL THEN printf('%d:%02d:%02d', f // 3600, (f % 3600) // 60, f % 60) END AS primeira_saida,
       CASE WHEN l IS NOT NULL THEN printf('%d:%02d:%02d', l // 3600, (l % 3600) // 60, l % 60) END AS ultimo_fim,
       janelas
FROM span ORDER BY fk_id_linha NULLS FIRST, fk_id_escala NULLS FIRST"""


def _seconds(column: str) -> str:
    return f"""CASE WHEN regexp_matches({column}, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
      THEN CAST(split_part({column}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({column}, ':', 2) AS BIGINT) * 60
           + CAST(split_part({column}, ':', 3) AS BIGINT) END"""


# Distinct trips, their spans, and every single run of every distinct service window.
_SERVICE_CTES = f"""
WITH t AS (SELECT DISTINCT trip_id, route_id, service_id, direction_id FROM trips),
span AS (
  SELECT trip_id, min({_seconds('departure_time')}) AS earliest, max({_seconds('arrival_time')}) AS latest,
         max(shape_dist_traveled) - min(shape_dist_traveled) AS metres
  FROM stop_times GROUP BY trip_id),
timed AS (SELECT *, CASE WHEN latest > earliest THEN latest - earliest END AS running FROM span),
windows AS (
  SELECT DISTINCT trip_id, {_seconds('start_time')} AS s, {_seconds('end_time')} AS e, headway_secs AS h
  FROM frequencies),
runs AS (
  SELECT trip_id, unnest(range(s, e, h)) AS start FROM windows WHERE s IS NOT NULL AND e IS NOT NULL AND h >= 1
  UNION ALL
  SELECT trip_id, earliest FROM t LEFT JOIN timed USING (trip_id)
  WHERE trip_id NOT IN (SELECT trip_id FROM frequencies))
"""

STOP_CALLS_BY_HOUR = _SERVICE_CTES + f""",
calls AS (SELECT DISTINCT trip_id, stop_id, stop_sequence, {_seconds('departure_time')} AS departure FROM stop_times)
SELECT c.stop_id AS id_ponto, t.service_id AS id_escala,
       CAST((r.start + c.departure - s.earliest) // 3600 AS INTEGER) AS hora, count(*) AS chamadas
FROM calls c JOIN t USING (trip_id) JOIN runs r USING (trip_id) JOIN timed s USING (trip_id)
GROUP BY ALL"""

FLEET_REQUIREMENT = _SERVICE_CTES + """,
line AS (SELECT DISTINCT route_id, agency_id FROM routes),
trips_out AS (
  SELECT l.agency_id, t.service_id, r.start, r.start + s.running AS back
  FROM t JOIN runs r USING (trip_id) JOIN timed s USING (trip_id) LEFT JOIN line l USING (route_id)
  WHERE s.running IS NOT NULL AND r.start IS NOT NULL),
changes AS (
  SELECT agency_id, service_id, moment, sum(n) AS n FROM (
    SELECT agency_id, service_id, start AS moment, 1 AS n FROM trips_out
    UNION ALL SELECT agency_id, service_id, back, -1 FROM trips_out)
  GROUP BY ALL),
buses AS (
  SELECT agency_id, service_id, moment, sum(n) OVER (PARTITION BY agency_id, service_id ORDER BY moment) AS n
  FROM changes)
SELECT CAST(agency_id AS BIGINT) AS fk_id_consorcio, service_id AS fk_id_escala, CAST(n AS BIGINT) AS veiculos,
       printf('%02d:%02d:%02d', moment // 3600, moment % 3600 // 60, moment % 60) AS pico
FROM buses QUALIFY row_number() OVER (PARTITION BY agency_id, service_id ORDER BY n DESC, moment) = 1"""

LINE_RUNNING_TIMES = _SERVICE_CTES + """
SELECT t.route_id AS id_linha, CAST(t.direction_id AS INTEGER) AS sentido, count(*) AS viagens,
       count(*) FILTER (WHERE s.running IS NULL) AS viagens_sem_tempo, min(s.running) / 60 AS minutos_min,
       avg(s.running) / 60 AS minutos_medio, max(s.running) / 60 AS minutos_max,
       sum(s.metres) FILTER (WHERE s.running IS NOT NULL) * 3.6
         / sum(s.running) FILTER (WHERE s.metres IS NOT NULL) AS velocidade_kmh
FROM t LEFT JOIN timed s USING (trip_id) GROUP BY ALL"""


COMPLETE_STOP_TIMES = f"""
WITH calls AS (
  SELECT trip_id, stop_sequence, min({_seconds('arrival_time')}) AS a, max({_seconds('departure_time')}) AS d,
         max(shape_dist_traveled) AS m, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS n
  FROM stop_times GROUP BY trip_id, stop_sequence),
timed AS (SELECT trip_id, n, m, coalesce(a, d) AS a, coalesce(d, a) AS d FROM calls WHERE a IS NOT NULL OR d IS NOT NULL),
gaps AS (
  SELECT c.trip_id, c.stop_sequence, c.n, c.m,
         (SELECT max(t.n) FROM timed t WHERE t.trip_id = c.trip_id AND t.n < c.n) AS p,
         (SELECT min(t.n) FROM timed t WHERE t.trip_id = c.trip_id AND t.n > c.n) AS q
  FROM calls c WHERE a IS NULL AND d IS NULL),
estimated AS (
  SELECT g.trip_id, g.stop_sequence, b.d + (e.a - b.d) * CASE
    WHEN b.m <> e.m AND g.m >= least(b.m, e.m) AND g.m <= greatest(b.m, e.m) THEN (g.m - b.m) / (e.m - b.m)
    ELSE (g.n - g.p) / (g.q - g.p) END AS t
  FROM gaps g LEFT JOIN timed b ON b.trip_id = g.trip_id AND b.n = g.p
              LEFT JOIN timed e ON e.trip_id = g.trip_id AND e.n = g.q)
SELECT DISTINCT s.trip_id AS id_viagem, s.stop_sequence AS sequencia, s.stop_id AS id_ponto,
       CAST(coalesce(c.a, c.d, g.t) AS DOUBLE) AS chegada, CAST(coalesce(c.d, c.a, g.t) AS DOUBLE) AS partida,
       c.a IS NULL AND c.d IS NULL AS sem_horario
FROM stop_times s JOIN calls c USING (trip_id, stop_sequence) LEFT JOIN estimated g USING (trip_id, stop_sequence)"""

_WEEKDAY_FLAG = "[monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)]"
SCHEDULED_KILOMETRES = _SERVICE_CTES + f""",
line AS (SELECT DISTINCT route_id, agency_id FROM routes),
days AS (SELECT CAST(unnest(range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
dates AS (
  SELECT DISTINCT service_id, day FROM calendar, days
  WHERE {_WEEKDAY_FLAG} = 1 AND day >= CAST(try_strptime(start_date, '%Y%m%d') AS DATE)
    AND (end_date IS NULL OR day <= CAST(try_strptime(end_date, '%Y%m%d') AS DATE)))
SELECT CAST(l.agency_id AS BIGINT) AS fk_id_consorcio, d.day AS data, count(*) AS partidas,
       count(*) FILTER (WHERE s.metres IS NULL) AS partidas_sem_distancia, sum(s.metres) / 1000 AS quilometros
FROM t JOIN runs r USING (trip_id) JOIN dates d USING (service_id)
     LEFT JOIN timed s USING (trip_id) LEFT JOIN line l USING (route_id)
GROUP BY ALL"""

LINES_COVERED_BY_OTHERS = """
WITH served AS (SELECT DISTINCT route_id, stop_id FROM trips JOIN stop_times USING (trip_id)),
sizes AS (SELECT route_id, count(*) AS n FROM served GROUP BY route_id)
SELECT a.route_id AS id_linha, b.route_id AS id_linha_cobertura, n AS pontos, count(*) AS pontos_comuns,
       count(*) / n AS cobertura
FROM served a JOIN served b ON a.stop_id = b.stop_id AND a.route_id <> b.route_id JOIN sizes s ON s.route_id = a.route_id
GROUP BY a.route_id, b.route_id, n HAVING count(*) / n >= 0.8"""


SPLIT_FEED_BY_AGENCY = """
WITH RECURSIVE op AS (SELECT DISTINCT agency_id AS o FROM agency),
r AS (SELECT DISTINCT agency_id AS o, route_id, route_short_name FROM routes WHERE agency_id IN (SELECT o FROM op)),
ro AS (SELECT DISTINCT o, route_id FROM r),
t AS (SELECT DISTINCT o, trip_id FROM ro JOIN trips USING (route_id)),
f AS (SELECT DISTINCT o, fare_id FROM ro JOIN fare_rules USING (route_id)),
a AS (SELECT o, o AS agency_id FROM op UNION SELECT o, agency_id FROM f JOIN fare_attributes USING (fare_id)),
s AS (SELECT DISTINCT o, stop_id FROM t JOIN stop_times USING (trip_id)
      UNION SELECT s.o, p.parent_station FROM s JOIN stops p USING (stop_id) WHERE p.parent_station IS NOT NULL),
dealt AS (
  SELECT o, 'agency' AS name FROM a JOIN agency USING (agency_id)
  UNION ALL SELECT o, 'calendar' FROM op, calendar
  UNION ALL SELECT agency_id, 'routes' FROM routes WHERE agency_id IN (SELECT o FROM op)
  UNION ALL SELECT o, 'fare_rules' FROM ro JOIN fare_rules USING (route_id)
  UNION ALL SELECT o, 'itinerario' FROM (SELECT DISTINCT o, route_short_name AS servico FROM r) JOIN itinerario USING (servico)
  UNION ALL SELECT o, 'stops' FROM s JOIN stops USING (stop_id)
  UNION ALL SELECT o, 'stop_times' FROM t JOIN stop_times USING (trip_id)
  UNION ALL SELECT o, 'fare_attributes' FROM f JOIN fare_attributes USING (fare_id)
  UNION ALL SELECT o, 'trips' FROM ro JOIN trips USING (route_id)
  UNION ALL SELECT o, 'frequencies' FROM t JOIN frequencies USING (trip_id)),
names AS (SELECT unnest(['agency', 'calendar', 'routes', 'fare_rules', 'itinerario', 'stops', 'stop_times',
                         'fare_attributes', 'trips', 'frequencies']) AS name)
SELECT CAST(op.o AS BIGINT) AS id_consorcio, names.name AS table_name, count(dealt.o) AS row_count
FROM op CROSS JOIN names LEFT JOIN dealt ON dealt.o = op.o AND dealt.name = names.name GROUP BY ALL"""
