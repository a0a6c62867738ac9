WITH r AS (SELECT * FROM @rebuild_carbody_registry@),
p AS (
    SELECT CAST(round(CAST(count(body_type) AS DECIMAL(38, 10)) * 100 / NULLIF(count(*), 0), 1) AS DECIMAL(4, 1)) AS body_type_pct,
           CAST(round(CAST(count(platform_code) AS DECIMAL(38, 10)) * 100 / NULLIF(count(*), 0), 1) AS DECIMAL(4, 1)) AS platform_pct,
           CAST(round(CAST(count(color_code) AS DECIMAL(38, 10)) * 100 / NULLIF(count(*), 0), 1) AS DECIMAL(4, 1)) AS color_pct
    FROM r
)
SELECT *, COALESCE(body_type_pct > 90 AND platform_pct > 90 AND color_pct > 90, false) AS all_above_90 FROM p
