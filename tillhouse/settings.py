"""Installation-specific shop settings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ShopSettings:
    """Attribute, store and address codes that identify the source values used by the warehouse."""

    # IDs of the catalog attributes that are mapped to columns.
    category_name_attribute: int = 42
    product_name_attribute: int = 70
    price_attribute: int = 74
    cost_attribute: int = 78
    weight_attribute: int = 79
    supplier_attribute: int = 174
    shipping_cost_attribute: int = 189

    # The store whose values apply unless another store overrides them, the entity type of product
    # attributes, and the address type that identifies an order's shipping address.
    default_store: int = 0
    product_entity_type: int = 4
    shipping_address_type: str = "shipping"

    @property
    def decimal_attributes(self) -> dict[str, int]:
        """Mapping of decimal product columns to their source attribute IDs."""
        return {
            "price": self.price_attribute,
            "cost": self.cost_attribute,
            "weight": self.weight_attribute,
            "shipping_cost": self.shipping_cost_attribute,
        }
