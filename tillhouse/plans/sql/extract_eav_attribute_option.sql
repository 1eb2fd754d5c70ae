select option_id, attribute_id, sort_order from option_elements
