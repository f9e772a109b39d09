"""DuckDB statements stating what the stored-model scoring and scoring-based jobs return.

They start from the raw tables (``invoice_lines`` and ``saved_models``) and are
used to test the Spark jobs of ``stored_models``, ``metrics`` and ``segments``.
"""

from tillroll.operators.cleaning import CLEAN_TRANSACTIONS_SQL, RAW_LINES_SQL
from tillroll.operators.features import CUSTOMER_FEATURES_SQL
from tillroll.schema import FEATURES

_COMPLETE = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
_LONG = " UNION ALL\n  ".join(f"SELECT CustomerID, '{f}' AS f, {f}::DOUBLE AS x FROM c" for f in FEATURES)

# Scaled vectors in long form: one row per (model, customer, feature position).
SCALED_LONG_CTES = f"""
customers AS ({CUSTOMER_FEATURES_SQL}),
c AS (SELECT * FROM customers WHERE {_COMPLETE}),
long AS ({_LONG}),
scaler AS (
  SELECT DISTINCT model_id, unnest(features) AS f, unnest(scaler_center) AS ctr,
         unnest(scaler_scale) AS sc, unnest(range(len(features))) AS i
  FROM saved_models),
v AS (SELECT s.model_id, l.CustomerID, s.i, (l.x - s.ctr) / s.sc AS val
      FROM scaler s JOIN long l ON l.f = s.f),
cen AS (SELECT model_id, Cluster, unnest(centroid) AS cv, unnest(range(len(centroid))) AS i FROM saved_models),
d AS (SELECT v.model_id, v.CustomerID, cen.Cluster, sum((v.val - cen.cv) * (v.val - cen.cv)) AS d2
      FROM v JOIN cen ON cen.model_id = v.model_id AND cen.i = v.i GROUP BY ALL),
assigned AS (
  SELECT model_id, CustomerID, CAST(Cluster AS INTEGER) AS Cluster, d2
  FROM (SELECT *, row_number() OVER (PARTITION BY model_id, CustomerID ORDER BY d2, Cluster) AS rn FROM d)
  WHERE rn = 1)"""

ASSIGN_CLUSTERS_SQL = f"""
WITH {SCALED_LONG_CTES}
SELECT model_id, CustomerID, Cluster, sqrt(d2) AS distance FROM assigned
"""

INERTIA_SQL = f"""
WITH {SCALED_LONG_CTES},
k AS (SELECT model_id, CAST(count(*) AS INTEGER) AS k FROM saved_models GROUP BY model_id),
a AS (SELECT model_id, CAST(count(*) AS BIGINT) AS customers, sum(d2) AS inertia FROM assigned GROUP BY model_id)
SELECT k.model_id, k, coalesce(customers, 0) AS customers, coalesce(inertia, 0.0) AS inertia
FROM k LEFT JOIN a ON a.model_id = k.model_id
"""

_MEANS = ",\n".join(f"avg({f}::DOUBLE) AS {f}" for f in FEATURES)
MEANS_CTE = f"""
means AS (SELECT a.model_id, a.Cluster, {_MEANS}
          FROM assigned a JOIN customers c2 ON c2.CustomerID = a.CustomerID GROUP BY ALL)"""

_MEANS_LONG = " UNION ALL\n  ".join(
    f"SELECT model_id, Cluster, '{f}' AS feature, {f} AS mean FROM means" for f in FEATURES
)

CLUSTER_PROFILE_SQL = f"""
WITH {SCALED_LONG_CTES}, {MEANS_CTE},
ml AS ({_MEANS_LONG})
SELECT model_id, Cluster, feature, mean, CAST(round_even(CAST(mean AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_1dp,
       (mean - min(mean) OVER w) / (max(mean) OVER w - min(mean) OVER w + 1e-9) AS heat
FROM ml WINDOW w AS (PARTITION BY model_id, feature)
"""


def _rank(col: str, direction: str) -> str:
    return (f"CAST(rank() OVER (PARTITION BY model_id ORDER BY {col} {direction}) "
            f"+ (count(*) OVER (PARTITION BY model_id, {col}) - 1) / 2.0 AS DOUBLE)")


RANKS_CTE = f"""
ranks AS (SELECT model_id, Cluster,
                 {_rank('Recency', 'ASC')} AS RecencyRank,
                 {_rank('Frequency', 'DESC')} AS FrequencyRank,
                 {_rank('Monetary', 'DESC')} AS MonetaryRank,
                 {_rank('ActiveDays', 'DESC')} AS ActiveDaysRank
          FROM means)"""

NAMES_CTE = """
names AS (SELECT model_id, Cluster,
                 CASE WHEN MonetaryRank = 1 AND FrequencyRank <= 2 THEN 'VIP Customers'
                      WHEN RecencyRank >= k - 1 THEN 'At-Risk Customers'
                      WHEN FrequencyRank <= 2 AND ActiveDaysRank <= 2 THEN 'Loyal Customers'
                      WHEN ActiveDaysRank = k THEN 'New Customers'
                      ELSE 'Low-Value Customers' END AS Segment
          FROM (SELECT *, count(*) OVER (PARTITION BY model_id) AS k FROM ranks)),
labelled AS (SELECT a.model_id, a.CustomerID, a.Cluster, n.Segment
             FROM assigned a JOIN names n ON n.model_id = a.model_id AND n.Cluster = a.Cluster)"""

CLUSTER_RANKS_SQL = f"""
WITH {SCALED_LONG_CTES}, {MEANS_CTE}, {RANKS_CTE}
SELECT * FROM ranks
"""

LABEL_SEGMENTS_SQL = f"""
WITH {SCALED_LONG_CTES}, {MEANS_CTE}, {RANKS_CTE}, {NAMES_CTE}
SELECT * FROM labelled
"""

SEGMENT_SIZES_SQL = f"""
WITH {SCALED_LONG_CTES}, {MEANS_CTE}, {RANKS_CTE}, {NAMES_CTE}
SELECT model_id, Cluster, Segment, CAST(count(*) AS BIGINT) AS Customers FROM labelled GROUP BY ALL
"""

SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}), clean AS ({CLEAN_TRANSACTIONS_SQL}),
{SCALED_LONG_CTES}, {MEANS_CTE}, {RANKS_CTE}, {NAMES_CTE}
SELECT l.model_id, l.Segment, strftime(t.InvoiceDate, '%Y-%m') AS YearMonth, sum(t.Revenue) AS Revenue,
       CAST(count(DISTINCT t.InvoiceNo) AS BIGINT) AS Orders, CAST(count(DISTINCT t.CustomerID) AS BIGINT) AS Customers
FROM clean t JOIN labelled l ON l.CustomerID = t.CustomerID
WHERE t.InvoiceDate IS NOT NULL GROUP BY ALL
"""

_PAIRS = """
pd AS (SELECT a.model_id, a.CustomerID AS p, b.CustomerID AS q, sqrt(sum((a.val - b.val) * (a.val - b.val))) AS dist
       FROM v a JOIN v b ON a.model_id = b.model_id AND a.i = b.i GROUP BY ALL),
sizes AS (SELECT model_id, Cluster, count(*) AS size FROM assigned GROUP BY ALL),
per AS (SELECT pd.model_id, pd.p, qa.Cluster AS qc, sum(pd.dist) AS s
        FROM pd JOIN assigned qa ON qa.model_id = pd.model_id AND qa.CustomerID = pd.q GROUP BY ALL),
ab AS (SELECT pa.model_id, pa.CustomerID, sz.size AS own_size,
              coalesce(max(CASE WHEN per.qc = pa.Cluster THEN per.s END), 0) / (sz.size - 1) AS a,
              min(CASE WHEN per.qc <> pa.Cluster THEN per.s / s2.size END) AS b
       FROM assigned pa JOIN sizes sz ON sz.model_id = pa.model_id AND sz.Cluster = pa.Cluster
       JOIN per ON per.model_id = pa.model_id AND per.p = pa.CustomerID
       JOIN sizes s2 ON s2.model_id = per.model_id AND s2.Cluster = per.qc
       GROUP BY pa.model_id, pa.CustomerID, sz.size),
sv AS (SELECT model_id, CASE WHEN own_size <= 1 OR greatest(a, b) = 0 THEN 0.0
                           ELSE (b - a) / greatest(a, b) END AS s FROM ab),
valid AS (SELECT model_id, count(*) AS k, sum(size) AS n FROM sizes GROUP BY model_id)"""

SILHOUETTE_SQL = f"""
WITH {SCALED_LONG_CTES}, {_PAIRS}
SELECT valid.model_id, CASE WHEN k >= 2 AND k <= n - 1 THEN avg(s) END AS silhouette
FROM valid JOIN sv ON sv.model_id = valid.model_id GROUP BY valid.model_id, k, n
"""

_CENTROIDS = """
mc AS (SELECT a.model_id, a.Cluster, v.i, avg(v.val) AS m
       FROM assigned a JOIN v ON v.model_id = a.model_id AND v.CustomerID = a.CustomerID GROUP BY ALL),
pc AS (SELECT a.model_id, a.Cluster, a.CustomerID, sqrt(sum((v.val - mc.m) * (v.val - mc.m))) AS dc
       FROM assigned a JOIN v ON v.model_id = a.model_id AND v.CustomerID = a.CustomerID
       JOIN mc ON mc.model_id = a.model_id AND mc.Cluster = a.Cluster AND mc.i = v.i GROUP BY ALL)"""

DAVIES_BOULDIN_SQL = f"""
WITH {SCALED_LONG_CTES}, {_CENTROIDS},
sp AS (SELECT model_id, Cluster, avg(dc) AS s FROM pc GROUP BY ALL),
cd AS (SELECT x.model_id, x.Cluster AS ci, y.Cluster AS cj, sqrt(sum((x.m - y.m) * (x.m - y.m))) AS dcc
       FROM mc x JOIN mc y ON x.model_id = y.model_id AND x.i = y.i AND x.Cluster <> y.Cluster GROUP BY ALL),
r AS (SELECT cd.model_id, cd.ci, max(CASE WHEN dcc = 0 THEN 0.0 ELSE (si.s + sj.s) / dcc END) AS r
      FROM cd JOIN sp si ON si.model_id = cd.model_id AND si.Cluster = cd.ci
      JOIN sp sj ON sj.model_id = cd.model_id AND sj.Cluster = cd.cj GROUP BY ALL),
k AS (SELECT model_id, count(*) AS k FROM sp GROUP BY model_id)
SELECT k.model_id, CASE WHEN k.k >= 2 THEN avg(r.r) END AS davies_bouldin
FROM k LEFT JOIN r ON r.model_id = k.model_id GROUP BY k.model_id, k.k
"""

CALINSKI_HARABASZ_SQL = f"""
WITH {SCALED_LONG_CTES}, {_CENTROIDS},
gm AS (SELECT v.model_id, v.i, avg(v.val) AS g FROM v JOIN assigned a
         ON a.model_id = v.model_id AND a.CustomerID = v.CustomerID GROUP BY ALL),
sz AS (SELECT model_id, Cluster, count(*) AS size FROM assigned GROUP BY ALL),
bb AS (SELECT mc.model_id, mc.Cluster, sum((mc.m - gm.g) * (mc.m - gm.g)) AS b2
       FROM mc JOIN gm ON gm.model_id = mc.model_id AND gm.i = mc.i GROUP BY ALL),
b AS (SELECT bb.model_id, sum(sz.size * bb.b2) AS B, count(*) AS k, sum(sz.size) AS n
      FROM bb JOIN sz ON sz.model_id = bb.model_id AND sz.Cluster = bb.Cluster GROUP BY bb.model_id),
w AS (SELECT model_id, sum(dc * dc) AS W FROM pc GROUP BY model_id)
SELECT b.model_id, CASE WHEN k >= 2 AND k <= n - 1 THEN
         CASE WHEN W = 0 THEN 1.0 ELSE (B / (k - 1)) / (W / (n - k)) END END AS calinski_harabasz
FROM b JOIN w ON w.model_id = b.model_id
"""

SEGMENT_COUNTRY_MIX_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}), clean AS ({CLEAN_TRANSACTIONS_SQL}),
{SCALED_LONG_CTES}, {MEANS_CTE}, {RANKS_CTE}, {NAMES_CTE},
pc AS (SELECT CustomerID, Country, sum(Revenue) AS Revenue FROM clean GROUP BY ALL),
mix AS (SELECT l.model_id, l.Segment, pc.Country, sum(pc.Revenue) AS Revenue, CAST(count(*) AS BIGINT) AS Customers
        FROM pc JOIN labelled l ON l.CustomerID = pc.CustomerID GROUP BY ALL)
SELECT model_id, Segment, Country, Revenue, Customers,
       Revenue / sum(Revenue) OVER (PARTITION BY model_id, Segment) AS RevenueShare
FROM mix
"""

SEGMENT_CHURN_WATCH_SQL = f"""
WITH {SCALED_LONG_CTES}, {MEANS_CTE}, {RANKS_CTE}, {NAMES_CTE},
away AS (SELECT l.model_id, l.Segment, l.CustomerID, c.Recency,
                CAST(median(c.Recency) OVER (PARTITION BY l.model_id, l.Segment) AS DOUBLE) AS MedianRecency
         FROM labelled l JOIN ({CUSTOMER_FEATURES_SQL}) c ON c.CustomerID = l.CustomerID)
SELECT *, Recency - MedianRecency AS DaysPast FROM away WHERE Recency > MedianRecency
"""

COMPARE_STORED_MODELS_SQL = f"""
WITH labelled AS ({LABEL_SEGMENTS_SQL}),
pairs AS (SELECT a.model_id AS ModelA, b.model_id AS ModelB, a.Cluster AS a, b.Cluster AS b, a.Segment = b.Segment AS same
          FROM labelled a JOIN labelled b ON a.CustomerID = b.CustomerID AND a.model_id < b.model_id),
cells AS (SELECT ModelA, ModelB, a, b, count(*) AS n FROM pairs GROUP BY ALL),
s AS (SELECT ModelA, ModelB, sum(n * (n - 1) / 2) AS s FROM cells GROUP BY ALL),
p AS (SELECT ModelA, ModelB, sum(n * (n - 1) / 2) AS p FROM (SELECT ModelA, ModelB, a, sum(n) AS n FROM cells GROUP BY ALL) GROUP BY ALL),
q AS (SELECT ModelA, ModelB, sum(n * (n - 1) / 2) AS q FROM (SELECT ModelA, ModelB, b, sum(n) AS n FROM cells GROUP BY ALL) GROUP BY ALL),
t AS (SELECT ModelA, ModelB, count(*) AS n, avg(CAST(same AS INTEGER)) AS same FROM pairs GROUP BY ALL)
SELECT ModelA, ModelB, n AS Customers, same AS SameSegment,
       coalesce((s - p * q / (n * (n - 1) / 2)) / nullif((p + q) / 2 - p * q / (n * (n - 1) / 2), 0), 1.0) AS AdjustedRand
FROM t JOIN s USING (ModelA, ModelB) JOIN p USING (ModelA, ModelB) JOIN q USING (ModelA, ModelB)
"""
