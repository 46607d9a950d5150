"""A five-order sample dataset, small enough to verify expected results by hand."""

from marketloom import model

SHOP_CSV_ROWS = {
    model.CUSTOMERS: ["c1,,,,SP", "c2,,,,SP", "c3,,,,RJ", "c4", "c5,,,,MG"],
    model.SELLERS: ["s1", "s2", "s3"],
    model.GEOLOCATION: ["01001,-23.5,-46.6"] * 2,
    model.CATEGORY_TRANSLATION: ["cat_a,alpha", "cat_b,beta"],
    model.PRODUCTS: ["p1,cat_a", "p2,cat_b", "p3,cat_x", "p4", "p5,cat_x"],
    model.ORDERS: [
        "o1,c1,delivered,2018-01-31 23:59:59,,,2018-02-02 11:59:59",
        "o2,c2,canceled,2018-02-01,,,2018-02-04",
        "o3,c3,shipped,2018-02-10 08:00:00",
        "o4,c4,delivered,,,,2018-03-01",
        "o5,c3,created,2018-04-05 10:00:00",
    ],
    model.ITEMS: [
        "o1,1,p1,s1,,49.97",
        "o1,2,p1,s1,,50.00",
        "o2,1,p3,s2,,100.00",
        "o3,1,p4,s2,,200.00",
        "o3,2,p1,s1,,500.00",
        "o4,1,p2,s2",
    ],
    model.PAYMENTS: [
        "o1,1,card,,90.00",
        "o1,2,voucher,,9.97",
        "o2,1,card,,100.01",
        "o3,1,bank_slip,,700.00",
        "o4,1",
        "o5,1,card",
    ],
    model.REVIEWS: ["r1,o1,5", "r1,o2,2", "r2,o3,4", "r3,o3", "r4,,1"],
}
