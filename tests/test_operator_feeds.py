"""Every operator's own feed loads like its part of the whole feed."""

from pyspark.sql import functions as F

from transitlake import jobs
from transitlake.plans.network import Network
from transitlake.plans.operator_feeds import operator_feed_path

from conftest import feed_dir
from rows import as_multiset


def test_an_operators_feed_loads_like_the_whole(spark, scratch):
    counts = jobs.split_feed_by_agency(spark, feed_dir("odd"), f"{scratch}/feeds").collect()
    routes = {r.id_consorcio: r.row_count for r in counts if r.table_name == "routes"}
    whole = Network.from_feed(spark, feed_dir("odd"))
    for operator in (max(routes, key=routes.get), min(routes, key=routes.get)):
        own = Network.from_feed(spark, operator_feed_path(f"{scratch}/feeds", operator), "csv")
        lines = whole.linha.where(F.col("fk_id_consorcio") == operator)
        trips = whole.viagem.join(lines, F.col("fk_id_linha") == F.col("id_linha"), "left_semi")
        visits = whole.pontos_de_parada.join(trips, F.col("fk_id_viagem") == F.col("id_viagem"), "left_semi")
        for found, expected in [(own.linha, lines), (own.viagem, trips), (own.pontos_de_parada, visits),
                                (own.escala, whole.escala)]:
            assert as_multiset(found.collect()) == as_multiset(expected.collect())
