-- dim_menu after its first load: one open version per item.
SELECT * FROM dim_menu
