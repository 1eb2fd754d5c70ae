select link_id, product_id, parent_id from catalog_product_link where source_table = 'catalog_product_super_link'
