SELECT fact_id, items, flight_status FROM basket_facts
