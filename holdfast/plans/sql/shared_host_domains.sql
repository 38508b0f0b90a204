WITH RECURSIVE placements AS (
    SELECT DISTINCT cluster_id, host FROM heartbeats WHERE cluster_id IS NOT NULL AND host IS NOT NULL
), linked AS (
    SELECT cluster_id, cluster_id AS other FROM placements
    UNION
    SELECT l.cluster_id, b.cluster_id
    FROM linked l JOIN placements a ON a.cluster_id = l.other JOIN placements b ON b.host = a.host
), members AS (
    SELECT cluster_id, min(other) AS domain_id FROM linked GROUP BY cluster_id
)
SELECT cluster_id, domain_id, domain_clusters, domain_hosts
FROM members JOIN (
    SELECT domain_id, count(DISTINCT cluster_id) AS domain_clusters, count(DISTINCT host) AS domain_hosts
    FROM members JOIN placements USING (cluster_id) GROUP BY domain_id
) USING (domain_id)
