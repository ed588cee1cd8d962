WITH RECURSIVE components AS (
    SELECT
        vec_id, generate_subscripts(embedding, 1) AS place,
        floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster
    FROM components
    WHERE place = 1
    QUALIFY cluster < 16
), centroids (moves, cluster, place, centre) AS (
    SELECT 0, cluster, place, value FROM seeds JOIN components USING (vec_id)
    UNION ALL
    SELECT moves + 1, cluster, place, coalesce(mean, centre)
    FROM centroids
    LEFT JOIN (
        SELECT cluster, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM (
            SELECT vec_id, arg_min(cluster, (distance, cluster)) AS cluster
            FROM (
                SELECT vec_id, cluster, sum((value - centre) * (value - centre)) AS distance
                FROM components JOIN centroids USING (place)
                GROUP BY vec_id, cluster
            )
            GROUP BY vec_id
        )
        JOIN components USING (vec_id)
        GROUP BY cluster, place
    ) USING (cluster, place)
    WHERE moves < 3
), assigned AS (
    SELECT
        vec_id, cluster, sum((value - centre) * (value - centre))::BIGINT AS distance,
        sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256
    FROM components JOIN centroids USING (place)
    WHERE moves = 3
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT
    vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    centroid_sha256
FROM assigned
