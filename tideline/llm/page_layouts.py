"""Small labelled pages, made up to train the extractor on layouts that a table of pages may lack.

``{s}`` stands for a few words and ``{l}`` for a paragraph; elements marked
``keep`` belong to the main text.
"""

LAYOUTS = [
    """<body><header class="site-header"><a href="/">{s}</a><nav class="menu"><ul><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li></ul></nav></header>
    <main keep><h1 keep>{s}</h1><p keep>{l}</p><p keep>{l}</p><h2 keep>{s}</h2><p keep>{s}</p></main>
    <aside class="sidebar"><h3>{s}</h3><ul><li><a href="/c">{s}</a></li></ul><p>{l}</p></aside><footer class="site-footer"><p>{s}</p></footer></body>""",
    """<body><div class="cookie-notice banner"><p>{l}</p><button>{s}</button></div><div id="header"><a href="/">{s}</a></div>
    <div id="content" keep><h1 keep>{s}</h1><p keep>{l}</p><ul keep><li keep>{s}</li><li keep>{s}</li></ul><blockquote keep><p keep>{l}</p></blockquote>
    <div class="ad advert"><p>{s}</p></div><p keep>{l}</p></div><div id="comments" class="comments"><h2>{s}</h2><div class="comment"><p>{l}</p></div><div class="comment"><p>{s}</p></div></div>
    <div id="footer">{s}</div></body>""",
    """<body><nav><a href="/a">{s}</a><a href="/b">{s}</a></nav><article keep><header keep><h1 keep>{s}</h1></header><section keep><h2 keep>{s}</h2><p keep>{l}</p><table keep><tr keep><td keep>{s}</td><td keep>{s}</td></tr></table></section>
    <aside class="related"><h3>{s}</h3><a href="/d">{s}</a></aside><form class="subscribe newsletter"><label>{s}</label><input><button>{s}</button></form><p keep>{s}</p></article>
    <section class="comments reader-comments"><h3>{s}</h3><p>{l}</p><p>{s}</p></section><footer><p>{s}</p><a href="/e">{s}</a></footer></body>""",
    """<body><div class="topbar menu"><ul><li><a href="/">{s}</a></li><li><a href="/n">{s}</a></li></ul></div><div class="notice alert"><p>{s}</p></div>
    <div class="post entry" keep><h1 class="title" keep>{s}</h1><div class="post-body article-text" keep><p keep>{l}</p><p keep>{s}</p><pre keep>{l}</pre><p keep>{l}</p></div></div>
    <div class="sponsored promo ad"><p>{l}</p></div><div class="share social"><a href="/s">{s}</a></div><ol class="comment-list"><li class="comment"><p>{l}</p></li></ol><div class="copyright footer">{s}</div></body>""",
    """<body><div class="ad">{s}</div><article keep><h1 keep>{s}</h1><p keep>{l}</p><div class="ad"><p>{s}</p></div><p keep>{s}</p><figure keep><figcaption keep>{s}</figcaption></figure><dl keep><dt keep>{s}</dt><dd keep>{l}</dd></dl></article>
    <div class="sidebar widget"><p>{l}</p></div><form action="/search"><input><p>{s}</p></form><dialog class="popup"><p>{s}</p></dialog><footer>{s}</footer></body>""",
    """<body><div class="nav menu"><a href="/">{s}</a></div><div class="main content" keep><h1 keep>{s}</h1><p keep>{l}</p><form class="contact"><label>{s}</label><p>{s}</p></form><p keep>{l}</p><ul keep><li keep>{s}</li></ul></div>
    <form class="newsletter">{s}<input></form><div class="footer"><p>{s}</p></div></body>""",
    """<body><div class="header">{s}</div><div class="story text" keep><h2 keep>{s}</h2><p keep>{l}</p><form>{s}<select><option>{s}</option></select></form><p keep>{s}</p><pre keep>{l}</pre></div><div class="notice warning">{l}</div>
    <div class="comments"><p>{l}</p><p>{s}</p></div></body>""",
    """<body><h1 keep>{s}</h1><p keep>{l}</p><p keep>{s}</p><p keep>{l}</p></body>""",
    """<body><nav>{s}</nav><article keep><h1 keep>{s}</h1><p keep>{l}</p><aside><p>{l}</p></aside><p keep>{l}</p><aside>{l}</aside><p keep>{s}</p>
    <section class="comments"><h2>{s}</h2><p>{l}</p><p>{s}</p></section></article><footer>{s}</footer></body>""",
    """<body><main keep><article keep><h1 keep>{s}</h1><section keep><p keep>{l}</p></section><aside><h2>{s}</h2><p>{s}</p><p>{l}</p></aside><p keep>{l}</p>
    <div id="comments"><h3>{s}</h3><div><p>{l}</p></div><div><p>{s}</p></div></div><div class="comment"><p>{l}</p></div></article></main></body>""",
    """<body><div><a href="/">{s}</a><a href="/a">{s}</a></div><div keep><div keep>{l}</div><div keep>{l}</div><div keep>{s}</div></div><div><a href="/b">{s}</a></div></body>""",
    """<body><div><a href="/">{s}</a></div><div keep>{s}</div><div keep>{l}</div><div keep>{l}</div></body>""",
]
