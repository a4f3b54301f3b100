WITH components AS (
  SELECT vec_id, generate_subscripts(embedding, 1) AS place,
         floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
  FROM (FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
  FROM components q JOIN components c ON q.place = c.place AND q.vec_id != c.vec_id
  WHERE q.vec_id % 50 = 0
  GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
