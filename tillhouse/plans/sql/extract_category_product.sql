select link_id, category_id, product_id, position
from catalog_product_link
where source_table = 'catalog_category_product'
