-- Zone yields as national yield times the crop and zone multiplier.
SELECT n.year, m.zone, n.crop, n.yield_kg_per_ha * m.multiplier AS yield_kg_per_ha
FROM {{rebuild_national_crop_yields}} n JOIN crop_multipliers m ON n.crop = m.crop
