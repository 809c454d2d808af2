WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND list_sum(list_transform(embedding, lambda x: x * x)) > 0
),
p AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id,
         list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS score
  FROM v a JOIN v b ON a.vec_id <> b.vec_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbor_id) AS rn FROM p)
SELECT vec_id, CAST(rn AS INTEGER) AS rank, neighbor_id, score FROM r WHERE rn <= 5
