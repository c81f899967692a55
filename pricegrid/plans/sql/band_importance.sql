WITH g AS (SELECT DISTINCT model_version, band, feature, gain FROM band_gains),
nb AS (SELECT model_version, count(DISTINCT band) AS bands FROM g GROUP BY ALL),
imp AS (SELECT g.model_version, feature, sum(gain) / any_value(bands) AS importance
        FROM g JOIN nb USING (model_version) GROUP BY ALL)
SELECT model_version, feature, round(importance + 1e-9, 6) AS importance FROM imp
