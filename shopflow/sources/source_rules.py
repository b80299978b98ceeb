"""Declared constraints of the source database, audited on landed rows.

These are the source schema's NOT NULL columns and varchar(n) lengths.
"""

NOT_NULL = {
    "categories": ["category_id", "category_name"],
    "suppliers": ["supplier_id", "company_name"],
    "shippers": ["shipper_id", "company_name"],
    "employees": ["employee_id", "last_name", "first_name"],
    "products": ["product_id", "product_name", "discontinued"],
    "customers": ["customer_id", "company_name"],
    "orders": ["order_id"],
    "order_details": ["order_id", "product_id", "unit_price", "quantity", "discount"],
}

# Maximum lengths of the varchar columns, per source table.
MAX_LENGTH = {
    "categories": {"category_name": 15},
    "suppliers": {"company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60,
                  "city": 15, "region": 15, "postal_code": 10, "country": 15, "phone": 24,
                  "fax": 24},
    "shippers": {"company_name": 40, "phone": 24},
    "employees": {"last_name": 20, "first_name": 10, "title": 30, "title_of_courtesy": 25,
                  "address": 60, "city": 15, "region": 15, "postal_code": 10, "country": 15,
                  "home_phone": 24, "extension": 4, "photo_path": 255},
    "products": {"product_name": 40, "quantity_per_unit": 20},
    "customers": {"customer_id": 5, "company_name": 40, "contact_name": 30,
                  "contact_title": 30, "address": 60, "city": 15, "region": 15,
                  "postal_code": 10, "country": 15, "phone": 24, "fax": 24},
    "orders": {"customer_id": 5, "ship_name": 40, "ship_address": 60, "ship_city": 15,
               "ship_region": 15, "ship_postal_code": 10, "ship_country": 15},
    "order_details": {},
}

# Foreign keys of the order model: (child, column, parent, parent key).
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "employee_id", "employees", "employee_id"),
    ("orders", "ship_via", "shippers", "shipper_id"),
    ("order_details", "order_id", "orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("employees", "reports_to", "employees", "employee_id"),
]
