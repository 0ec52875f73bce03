-- The four food-security series per year 2010-2023, nulls dropped, repeated values averaged.
SELECT year,
  avg(value) FILTER (WHERE code = 'FS.FOODPRICE.IX') AS food_price_index,
  avg(value) FILTER (WHERE code = 'FS.FOODPROD.IX') AS food_production_index,
  avg(value) FILTER (WHERE code = 'FS.UNDERNOUR.PC') AS undernourishment_pct,
  avg(value) FILTER (WHERE code = 'FS.CEREALYLD.KG') AS cereal_yield_kg
FROM {{indicator_records}}
WHERE code IN ('FS.FOODPRICE.IX', 'FS.FOODPROD.IX', 'FS.UNDERNOUR.PC', 'FS.CEREALYLD.KG')
  AND value IS NOT NULL AND year BETWEEN 2010 AND 2023
GROUP BY year
