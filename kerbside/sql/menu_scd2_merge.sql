-- dim_menu after the next day's menu: changed current versions closed, new versions opened (plain inequality).
SELECT * FROM dim_menu_day2
