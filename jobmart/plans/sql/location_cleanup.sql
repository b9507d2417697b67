SELECT entry AS raw_location, clean AS clean_location, levels::INT AS levels, known AS known_province,
       count(DISTINCT id) AS postings
FROM lake JOIN locations ON text = location_name GROUP BY ALL
