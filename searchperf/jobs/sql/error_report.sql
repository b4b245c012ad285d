SELECT DISTINCT error_id, site_id, coalesce(nullif(error_type, ''), 'Unknown Error') AS subtitle,
       concat(
           e'**エラーメッセージ:**\n', error_message,
           e'\n\n**エラータイプ:** ' || nullif(error_type, ''),
           e'\n\n**発生時刻:** ', strftime(timezone('Asia/Tokyo', occurred_at), '%Y-%m-%d %H:%M:%S'),
           if(len(context) > 0, e'\n\n**コンテキスト情報:**\n', ''),
           array_to_string(['- ' || coalesce(c.name, 'None') || ': ' || coalesce(c.value, 'None') || chr(10)
                            FOR c IN context IF c IS NOT NULL], ''),
           e'\n\n**トレースバック（末尾）:**\n```\n' || right(nullif(traceback, ''), 500) || e'\n```') AS message
FROM error_log
