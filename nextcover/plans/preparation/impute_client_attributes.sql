-- uses: reconcile_client_attributes
WITH repaired AS (
    SELECT client_id, owner_type, marital_status, 2026 - year(licence_date) AS driving_years,
           CASE WHEN age IS NULL OR age BETWEEN 18 AND 90 THEN age
                WHEN marital_status IS NOT NULL AND municipality IS NOT NULL
                THEN median(age) OVER (PARTITION BY marital_status, municipality) END::DOUBLE AS age
    FROM reconcile_client_attributes
), bucketed AS (
    SELECT *, CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN 0 WHEN age <= 35 THEN 1 WHEN age <= 50 THEN 2
                   WHEN age <= 65 THEN 3 WHEN age <= 100 THEN 4 END AS age_bucket
    FROM repaired
), status_counts AS (
    SELECT age_bucket, marital_status, count(*) AS n FROM bucketed WHERE marital_status IS NOT NULL GROUP BY ALL
)
SELECT client_id, age, age_bucket,
       CASE WHEN owner_type = 1 THEN coalesce(
           driving_years,
           (SELECT median(driving_years) FROM bucketed AS peer WHERE peer.age_bucket = client.age_bucket),
           (SELECT median(driving_years) FROM bucketed)) END::DOUBLE AS driving_years,
       CASE WHEN owner_type = 1 THEN coalesce(
           marital_status,
           (SELECT marital_status FROM status_counts AS peer WHERE peer.age_bucket = client.age_bucket
            ORDER BY n DESC, marital_status LIMIT 1),
           (SELECT marital_status FROM status_counts GROUP BY 1 ORDER BY sum(n) DESC, 1 LIMIT 1)) END AS marital_status
FROM bucketed AS client
