select category_id as source_category_id, reached as ancestor_id, hops as distance from category_walks
