select * exclude (options) from eav_attribute
