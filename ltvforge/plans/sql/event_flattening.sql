-- Nested analytics events flattened to one transaction row each.
SELECT user_pseudo_id AS customer_id,
       CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS date,
       CAST(COALESCE(event_value_in_usd, 0) AS DOUBLE) AS value,
       event_name = 'add_payment_info' AS event_is_add_payment_info,
       event_name = 'add_shipping_info' AS event_is_add_shipping_info,
       event_name = 'add_to_cart' AS event_is_add_to_cart,
       event_name = 'begin_checkout' AS event_is_begin_checkout,
       event_name = 'page_view' AS event_is_page_view,
       event_name = 'purchase' AS event_is_purchase,
       event_name = 'select_item' AS event_is_select_item,
       event_name = 'select_promotion' AS event_is_select_promotion,
       event_name = 'user_engagement' AS event_is_user_engagement,
       event_name = 'view_item' AS event_is_view_item,
       event_name = 'view_item_list' AS event_is_view_item_list,
       event_name = 'view_promotion' AS event_is_view_promotion,
       event_name = 'view_search_results' AS event_is_view_search_results,
       CASE WHEN event_name = 'page_view'
            THEN list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value END AS page_view_page_title,
       COALESCE('dimension10_' || list_filter(user_properties, lambda x: x.key = 'dimension10')[1].value.string_value,
                '(not set)') AS user_dimension10,
       device.category AS device_category,
       device.web_info.browser AS device_web_info_browser,
       geo.city AS geo_city,
       traffic_source.medium AS traffic_source_medium
FROM web_events
