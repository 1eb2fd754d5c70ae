select * exclude (attribute_id) from label_elements
