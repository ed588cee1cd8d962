SELECT *
FROM (
    VALUES
        ('AF', 'Africa'), ('AN', 'Antarctica'), ('AS', 'Asia'), ('EU', 'Europe'),
        ('NA', 'North America'), ('NAM', 'North America'),
        ('OC', 'Oceania'), ('OCE', 'Oceania'),
        ('SA', 'South America'), ('SAM', 'South America')
) AS codes (spelling, continent_label)
