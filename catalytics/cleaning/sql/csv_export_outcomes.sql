WITH incoming AS {{cleaning/csv_typed_records}}
FROM {{cleaning/listing_outcomes}}
