-- Registrations without three identifiers, postal code and city backfilled in file order.
SELECT row_id, county,
  last_value(city IGNORE NULLS) OVER (ORDER BY row_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city,
  state,
  last_value(postal_code IGNORE NULLS) OVER (ORDER BY row_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS postal_code,
  model_year, make, model, electric_vehicle_type, cafv_eligibility, electric_range, base_msrp, vehicle_location, electric_utility, census_tract
FROM ev_registrations
