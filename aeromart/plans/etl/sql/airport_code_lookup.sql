SELECT iata_code, src_pos, airport_ident, airport_name_ref, country_code, region_code, listing_count
FROM latest_listings
