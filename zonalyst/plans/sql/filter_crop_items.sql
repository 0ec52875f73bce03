-- Crop records whose item contains maize, cassava or yam, ignoring case.
SELECT * FROM {{crop_records}}
WHERE contains(lower(item), 'maize') OR contains(lower(item), 'cassava') OR contains(lower(item), 'yam')
