SELECT business_id, name, city, state, stars, review_count FROM businesses WHERE lower(state) = 'pa'
