-- uses: distinct_alerts, distinct_facts
SELECT event_type,
       (row_number() OVER (PARTITION BY event_type ORDER BY passports DESC, alerts DESC, terminal))::INT AS place,
       terminal, passports, alerts, operations
FROM (SELECT event_type, terminal, count(DISTINCT passport) AS passports, count(*) AS alerts FROM distinct_alerts GROUP BY ALL)
JOIN (SELECT terminal, count(*) AS operations FROM distinct_facts GROUP BY ALL) USING (terminal)
QUALIFY place <= 10
